"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs run more plans per batch than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for tierline jobs.

    The jobs also work with any other session. Omit ``master`` to let spark-submit set it.
    """
    builder = SparkSession.builder.appName("tierline")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings that are not already explicitly configured on the session.

    Intended for settings that Spark reads once, when a DataFrame is cached or a write begins.
    Settings are reference-counted across threads and unset when the last context exits.
    """
    with _SETTINGS_LOCK:
        managed_keys = [
            name
            for name in settings
            if _SETTING_REF_COUNTS[spark, name] or not spark.conf.get(name, None)
        ]
        for name in managed_keys:
            _SETTING_REF_COUNTS[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in managed_keys:
                _SETTING_REF_COUNTS[spark, name] -= 1
                if not _SETTING_REF_COUNTS[spark, name]:
                    del _SETTING_REF_COUNTS[spark, name]
                    spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, waiting for all of them before raising the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
