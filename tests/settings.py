"""Temporary Spark session config overrides for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Force large-data query plans on small inputs: split hot keys and disable broadcast joins.
LARGE_DATA_CONF = {
    "spark.tierline.minHotRows": "2",
    "spark.tierline.maxBroadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
