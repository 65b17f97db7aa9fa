"""Tests for restart recovery, late data handling and alerting in the streaming jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import comments, day, frame, posts, responses
from tierline.plans import maintenance
from tierline.plans.bronze import ingest
from tierline.plans.gold import COMMENTS_PER_POST, read_counts
from tierline.plans.silver import refine
from tierline.queries.streams import late_row_routing
from tierline.schemas import AUDIT_SCHEMA, POST_SCHEMA
from tierline.sources.landing import stream_lines
from tierline.sources.tables import Table
from tierline.streaming import layers, monitors
from tierline.streaming.lateness import DailyCounts
from tierline.streaming.replay import Replay
from tierline.streaming.sinks import SinkConfig


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a source directory and runs a job on the new files."""

    def run(job, df):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))
        query = job(stream, SinkConfig(str(tmp_path / "progress")))
        query.awaitTermination()
        return query

    return run


def test_batch_retry_does_not_duplicate_audit_rows(spark, lake, deliver, monkeypatch):
    job = partial(layers.ingest_responses, lake)
    original_append = layers.append_audit_rows

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "append_audit_rows", append_then_fail)
        deliver(
            job,
            responses(spark, ("posts", [{"id": 1}], 1), ("posts", [], 1), ("x", [], 1)),
        )
    deliver(job, responses(spark))
    assert_same_rows(
        lake.audit.read().select("table_name", "status"), [("posts", "FAILED")]
    )
    assert_same_rows(lake.bronze("posts").read().select("id"), [(1,)])


def test_versions_are_written_exactly_once_after_batch_failure(
    spark, lake, deliver, monkeypatch
):
    job = partial(layers.drop_resends, lake, "versions")
    original_append = Table.append

    def fail_digest_append(table, *args, **kwargs):
        if table.name.endswith("digests"):
            raise OSError("lost the connection")
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_digest_append)
        deliver(
            job,
            posts(spark, (1, 7, "", None, 1), (1, 7, "", None, 1), (1, 7, None, "", 1)),
        )
    query = deliver(job, posts(spark, (1, 7, "", None, 400), (1, 7, "", "", 400)))
    stored_df = lake.bronze("versions").read().select("title", "body", "ingestion_time")
    assert_same_rows(
        stored_df, [("", None, day(1)), (None, "", day(1)), ("", "", day(400))]
    )
    assert not query.lastProgress.stateOperators


def test_batch_jobs_process_streamed_bronze_with_consistent_tie_breaking(
    spark, lake, deliver
):
    def make_post(post_id: int, title: str) -> dict:
        return {"id": post_id, "userId": 7, "title": title, "body": ""}

    pages = [
        ("posts", [make_post(1, "z"), make_post(1, "a")], 1),
        ("posts", [make_post(2, "streamed")], 2),
    ]
    deliver(partial(layers.ingest_responses, lake), responses(spark, *pages))
    ingest(
        lake,
        responses(spark, ("posts", [make_post(3, "loaded")], 3)),
        "posts",
        POST_SCHEMA,
    )
    reload_df = responses(spark, ("posts", [make_post(2, "reloaded")], 2))
    maintenance.reload_days(
        lake, reload_df, "posts", POST_SCHEMA, day(2).date(), day(2).date()
    )
    assert maintenance.purge_superseded(lake, "posts", day(9).date()) == 1
    refine(lake, "posts")
    clean_df = lake.silver("posts_clean").read().select("id", "title")
    assert_same_rows(clean_df, [(1, "z"), (2, "reloaded"), (3, "loaded")])


def test_replay_splits_input_into_micro_batches_by_byte_limit(spark, tmp_path):
    spark.range(40, numPartitions=4).write.parquet(str(tmp_path / "table"))
    sizes = []

    def record_batch_sizes(stream, sinks):
        return sinks.for_each_batch(
            stream, "sizes", lambda batch, _: sizes.append(batch.count())
        )

    source_df = spark.read.parquet(str(tmp_path / "table"))
    Replay(spark, record_batch_sizes, bytes_per_batch=1).feed(source_df, deliveries=2)
    assert [size for size in sizes if size] == [10] * 4


def test_landed_files_propagate_to_bronze_silver_and_gold(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    sinks = SinkConfig(str(tmp_path / "progress"))
    landing_dir.mkdir()
    for post_id in (1, 2):
        # The second line is deliberately truncated to simulate a corrupt record.
        record = (
            f'{{"id": 1, "postId": {post_id}, "name": "", "email": "", "body": ""}}'
        )
        (landing_dir / f"{post_id}.jsonl").write_text(f"{record}\n{record[:-1]}\n\n")
        lines = stream_lines(spark, str(landing_dir))
        layers.refine_landed_comments(lake, lines, sinks).awaitTermination()
        assert_same_rows(read_counts(lake, COMMENTS_PER_POST), [(post_id, 1)])
    assert lake.bronze("comments").read().count() == 2
    assert lake.bronze("comments_corrupt").read().count() == 2


def test_late_failure_merges_two_bursts_into_one_alert(spark, lake, deliver):
    def make_failed_runs(*days):
        rows = [
            (str(n), "bronze", "posts", "FAILED", None, day(n), day(n), "")
            for n in days
        ]
        return frame(spark, AUDIT_SCHEMA, rows)

    job = partial(monitors.watch_failures, lake)
    deliver(job, make_failed_runs(1, 1, 3.5))
    assert monitors.get_alerted_bursts(lake).isEmpty()
    deliver(job, make_failed_runs(2.25))
    deliver(job, make_failed_runs(4.76))
    expected = [("bronze", "posts", day(1), day(3.5), 4)]
    assert_same_rows(monitors.get_alerted_bursts(lake), expected)
    assert_same_rows(lake.gold(monitors.FAILURE_ALERTS).read().drop("run_id"), expected)


def test_closed_day_is_published_once_and_late_rows_keep_all_columns(
    spark, lake, deliver
):
    counts = DailyCounts(lake, "comments")
    for days in ([1, 3], [1, 4], [1, 2]):
        comments_df = comments(spark, *((None, 1, None, day_num) for day_num in days))
        deliver(counts.start, comments_df.coalesce(1))
    assert_same_rows(counts.final_days.read().drop("run_id"), [(day(1).date(), 2)])
    assert_same_rows(
        counts.late_rows.read().drop("run_id"), comments(spark, (None, 1, None, 1))
    )
    assert_same_rows(
        counts.open_days(), [(day(day_num).date(), 1) for day_num in (2, 3, 4)]
    )


def test_watermark_ignores_future_outliers_and_advances_after_data_gap(
    spark, lake, deliver
):
    counts = DailyCounts(lake, "comments")
    for days in ([4_000, 1, 2, 300, 1], [4_000, 1, 100, 2, 101, 2]):
        comments_df = comments(spark, *((None, 1, None, day_num) for day_num in days))
        deliver(counts.start, comments_df.coalesce(1))
    closed_days = [(1, 3, 0, True), (2, 2, 1, True)]
    open_days = [
        (100, 1, 0, False),
        (101, 1, 0, False),
        (300, 1, 0, False),
        (4_000, 2, 0, False),
    ]
    expected = [
        (day(day_num).date(), *stats) for day_num, *stats in closed_days + open_days
    ]
    assert_same_rows(counts.summary(), expected)


@pytest.mark.parametrize(
    "data, deliveries", [("larger_folder", 1), ("larger_folder", 5), ("odd_folder", 3)]
)
def test_late_row_routing_matches_brute_force(spark, request, data, deliveries):
    folder = request.getfixturevalue(data)
    on_time, late, seen_dates, watermark = Counter(), Counter(), set(), date.min
    for row in brute_force.read_rows(folder, "bronze_comments"):
        dt = row["ingestion_date"]
        (late if dt < watermark else on_time)[dt] += 1
        if dt not in seen_dates and any(
            dt - timedelta(lag) in seen_dates for lag in range(1, 15)
        ):
            watermark = max(watermark, dt - timedelta(2))
        seen_dates.add(dt)
    expected = [(dt, on_time[dt], late[dt], dt < watermark) for dt in seen_dates]
    assert late
    assert_same_rows(late_row_routing(spark, folder, deliveries), expected)
