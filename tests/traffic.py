"""Helpers to capture Spark I/O metrics and generate rows large enough to show up in them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import day
from tierline.staging import materialize

BODY_BYTES = 1_024


def make_large_posts(
    spark: SparkSession, ids: range, day_num: float, userid: str = "id % 50"
) -> DataFrame:
    """Generate bronze posts in four files, with hash digests as bodies to resist compression."""
    digests = (
        F.sha2(F.expr(f"concat(id, '/{day_num}/{salt}')"), 512) for salt in range(8)
    )
    posts_df = spark.range(ids.start, ids.stop, ids.step, 4).withColumns(
        {
            "userid": F.expr(userid),
            "title": F.lit(""),
            "body": F.concat(*digests),
            "ingestion_time": F.lit(day(day_num)),
            "ingestion_date": F.lit(day(day_num).date()),
        }
    )
    return materialize(posts_df)


@dataclass
class IOMetrics:
    shuffled_bytes: int = 0
    written_bytes: int = 0
    most_rows_scanned_by_a_task: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Capture I/O metrics for the Spark jobs run in the block. Values are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    io_metrics = IOMetrics()
    sc.addJobTag(tag)
    try:
        yield io_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Stage info may be missing: in a long session, Spark evicts skipped stages first.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        io_metrics.shuffled_bytes += stage.shuffleWriteBytes()
        io_metrics.written_bytes += stage.outputBytes()
        tasks = (
            jvm_sc.statusStore()
            .taskList(stage_id, stage.attemptId(), stage.numTasks())
            .iterator()
        )
        while tasks.hasNext():
            if (task_metrics := tasks.next().taskMetrics()).isDefined():
                records_read = task_metrics.get().inputMetrics().recordsRead()
                io_metrics.most_rows_scanned_by_a_task = max(
                    io_metrics.most_rows_scanned_by_a_task, records_read
                )
