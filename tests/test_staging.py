"""Tests for staging intermediate results and for the session helpers."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tierline.session import preferring, run_concurrently
from tierline.staging import (
    iter_row_chunks,
    materialize_and_count,
    release,
    shared_folder,
)


def test_rows_are_staged_in_configured_checkpoint_dir(spark):
    staged_df, count = materialize_and_count(spark.range(5))
    assert count == staged_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_cluster_staging_requires_shared_storage():
    def mock_cluster_session(warehouse_dir: str) -> Mock:
        context = Mock(master="yarn", getCheckpointDir=lambda: None)
        return Mock(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        shared_folder(mock_cluster_session("hdfs:///warehouse")) == "hdfs:///warehouse"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session("file:/home/someone/warehouse"))


def test_iter_row_chunks_yields_all_rows(spark):
    chunks = [
        [row.id for row in chunk] for chunk in iter_row_chunks(spark.range(7), size=3)
    ]
    assert chunks == [[0, 1, 2], [3, 4, 5], [6]]


def test_release_deletes_files_only_for_original_staged_dataframe(spark):
    staged_df, _ = materialize_and_count(spark.range(5))
    staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
    release(staged_df.filter("id > 0"), spark.read.parquet(str(staged_file)))
    assert staged_file.exists()
    release(staged_df)
    assert not staged_file.exists()


def test_preferred_config_persists_until_last_context_exits(spark):
    first, second = (
        preferring(spark, {"spark.tierline.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.tierline.example") == "on"
    assert spark.conf.get("spark.tierline.example", None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
