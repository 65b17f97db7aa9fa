"""Tests for bronze ingestion and table maintenance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import day, posts, responses
from tierline.plans import bronze, maintenance
from tierline.plans.bronze import DATE_PARTITION_COLUMNS, NO_DATA_MESSAGE, NoDataError
from tierline.queries import upkeep
from tierline.schemas import POST_SCHEMA
from tierline.sources.widening import SchemaConflictError


def page(spark, *ids, on=1, **extra_fields):
    return responses(spark, ("posts", [{"id": key, **extra_fields} for key in ids], on))


def stored_ids(lake):
    return sorted(row.id for row in lake.bronze("posts").read().collect())


def read_audit_outcomes(lake):
    return lake.audit.read().select("status", "record_count", "error_message")


def list_partition_files(lake, day_number):
    files = lake.bronze("posts").read().inputFiles()
    return {
        path for path in files if f"/ingestion_date={day(day_number).date()}/" in path
    }


def test_loads_append_to_date_partitions_and_are_audited(spark, lake):
    for _ in range(2):
        assert bronze.ingest(lake, page(spark, 1, 2), "posts", POST_SCHEMA) == 2
    assert stored_ids(lake) == [1, 1, 2, 2]
    assert len(list_partition_files(lake, 1)) == 2
    assert_same_rows(read_audit_outcomes(lake), [("SUCCESS", 2, "")] * 2)


def test_ingest_respects_write_mode_for_existing_table(spark, lake):
    bronze.ingest(lake, page(spark, 1), "posts", POST_SCHEMA, "error")
    bronze.ingest(lake, page(spark, 2, on=2), "posts", POST_SCHEMA, "overwrite")
    assert bronze.ingest(lake, page(spark, 3), "posts", POST_SCHEMA, "ignore") == 0
    with pytest.raises(FileExistsError):
        bronze.ingest(lake, page(spark, 4), "posts", POST_SCHEMA, "error")
    with pytest.raises(NoDataError):
        bronze.ingest(lake, page(spark), "posts", POST_SCHEMA, "overwrite")
    assert stored_ids(lake) == [2]


@pytest.mark.parametrize("schema", [POST_SCHEMA, None], ids=["declared", "inferred"])
def test_empty_load_fails_and_is_audited(spark, lake, schema):
    with pytest.raises(NoDataError, match="'empty': 1"):
        bronze.ingest(lake, page(spark), "posts", schema)
    assert stored_ids(lake) == []
    assert_same_rows(read_audit_outcomes(lake), [("FAILED", None, NO_DATA_MESSAGE)])


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, lake):
    bronze.ingest(lake, page(spark, 1), "posts")
    bronze.ingest(lake, page(spark, 2, tags=["a"], likes=3), "posts")
    with pytest.raises(SchemaConflictError, match="likes"):
        bronze.ingest(lake, page(spark, 3, likes="many"), "posts")
    bronze_df = lake.bronze("posts").read().select("id", "tags", "likes")
    assert_same_rows(bronze_df, [(1, None, None), (2, ["a"], 3)])


def test_declared_schema_adds_field_with_type_of_first_non_null_value(spark, lake):
    def ingest_post(key, **extra_fields):
        bronze.ingest(
            lake,
            page(spark, key, **extra_fields),
            "posts",
            POST_SCHEMA,
            keep_new_fields=True,
        )

    ingest_post(1, likes=None, tags=None, o={"a": "x", "b": None})
    old_files = list_partition_files(lake, 1)
    ingest_post(2, likes=3, tags=["a"], o={"A": 1, "b": {"c": True}})
    with pytest.raises(SchemaConflictError, match="'o.a' .* from string to bigint"):
        ingest_post(3, o={"a": 5})
    bronze_df = (
        lake.bronze("posts").read().select("id", "likes", "tags", "o.a", "o.b.c")
    )
    assert_same_rows(bronze_df, [(1, None, None, "x", None), (2, 3, ["a"], None, True)])
    assert old_files < list_partition_files(lake, 1)


def test_column_limit_failure_is_isolated_to_endpoint_and_audited(spark, lake):
    pages = responses(
        spark, ("wide", [dict.fromkeys("abcd", 1)], 1), ("posts", [{"id": 1}], 1)
    )
    endpoints = bronze.ingest_all_endpoints(lake, pages, max_columns=3)
    assert [endpoint.name for endpoint in endpoints] == ["posts"]
    expected_failure = ("FAILED", None, "The records have more than 3 top-level fields")
    assert_same_rows(read_audit_outcomes(lake), [expected_failure, ("SUCCESS", 1, "")])


def test_ingests_many_endpoints_into_separate_tables(spark, lake):
    names = [
        "posts",
        "Posts",
        "",
        "a/b",
        *(f"t{number}" for number in range(bronze.MAX_RESCANS)),
    ]
    pages = responses(
        spark, ("empty", [], 1), *((name, [{"from": name}], 1) for name in names)
    )
    endpoints = bronze.ingest_all_endpoints(lake, pages)
    assert [endpoint.name for endpoint in endpoints] == sorted(names)
    for endpoint in endpoints:
        assert_same_rows(
            lake.bronze(endpoint.table_name).read().select("from"), [(endpoint.name,)]
        )
    expected = [("FAILED", None, NO_DATA_MESSAGE), *[("SUCCESS", 1, "")] * len(names)]
    assert_same_rows(read_audit_outcomes(lake), expected)


def test_corrupt_landing_lines_are_quarantined(lake, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "export.jsonl").write_bytes(b'{"id": 1}\r\n\n{"id": 2\n{"id": 3}')
    assert (
        bronze.ingest_landing_folder(lake, str(tmp_path), "posts", POST_SCHEMA, day(5))
        == 2
    )
    assert stored_ids(lake) == [1, 3]
    corrupt_df = bronze.corrupt_table(lake, "posts").read()
    assert_same_rows(corrupt_df, [('{"id": 2', day(5), day(5).date())])


def test_writes_one_audit_row_per_fetch(spark, lake):
    bronze.audit_fetches(
        lake, responses(spark, ("posts", [{}, {}], 1), ("posts", [], 1))
    )
    assert_same_rows(
        read_audit_outcomes(lake),
        [("SUCCESS", 2, ""), ("FAILED", None, NO_DATA_MESSAGE)],
    )


def test_reload_overwrites_only_partitions_in_date_range(spark, lake):
    lake.bronze("posts").append(
        posts(spark, *((n, 7, "", "", n) for n in (1, 2, 3, 4))), DATE_PARTITION_COLUMNS
    )
    unaffected_files = list_partition_files(lake, 1) | list_partition_files(lake, 4)
    pages = responses(
        spark, *(("posts", [{"id": 20}], fetch_day) for fetch_day in (1.999, 2, 4))
    )
    assert (
        maintenance.reload_days(
            lake, pages, "posts", POST_SCHEMA, day(2).date(), day(3).date()
        )
        == 1
    )
    assert stored_ids(lake) == [1, 4, 20]
    assert (
        list_partition_files(lake, 1) | list_partition_files(lake, 4)
        == unaffected_files
    )


def test_reload_rejects_table_not_partitioned_by_date(spark, lake):
    lake.bronze("posts").append(posts(spark, (1, 7, "", "", 1)))
    with pytest.raises(SchemaConflictError, match="not partitioned"):
        maintenance.reload_days(
            lake, page(spark, 2, on=2), "posts", POST_SCHEMA, *[day(2).date()] * 2
        )
    assert stored_ids(lake) == [1]


def test_purge_rewrites_only_old_partitions_with_superseded_rows(spark, lake):
    rows = [(1, 1), (1, 5), (1, 6), (2, 2), (2, 2), (3, 3)]
    lake.bronze("posts").append(
        posts(spark, *((key, None, "", "", n) for key, n in rows)),
        DATE_PARTITION_COLUMNS,
    )
    unaffected_files = list_partition_files(lake, 3) | list_partition_files(lake, 5)
    deleted_counts = [
        maintenance.purge_superseded(lake, "posts", day(5).date()) for _ in range(2)
    ]
    assert deleted_counts == [2, 0]
    assert stored_ids(lake) == [1, 1, 2, 3]
    assert (
        list_partition_files(lake, 3) | list_partition_files(lake, 5)
        == unaffected_files
    )


def test_compaction_rewrites_closed_partitions_once_and_preserves_rows(spark, lake):
    df = posts(spark, (1, 7, "", "", 1), (None, 7, "", "", 2))
    table = lake.bronze("posts")
    for _ in range(3):
        table.append(df, DATE_PARTITION_COLUMNS)
    open_partition_files = list_partition_files(lake, 2)
    rewritten_dates = [
        maintenance.compact(lake, "posts", day(2).date()) for _ in range(2)
    ]
    assert rewritten_dates == [{day(1).date()}, set()]
    assert (
        len(list_partition_files(lake, 1)) == 1
        and list_partition_files(lake, 2) == open_partition_files
    )
    assert_same_rows(table.read(), df.union(df).union(df))


def test_compaction_splits_oversized_partition_into_files_near_target_size(spark, lake):
    ids = F.expr("explode(sequence(1L, 20000L))")
    df = posts(spark, (0, 7, "", "", 1)).withColumn("id", ids)
    table = lake.bronze("posts")
    table.append(
        df.withColumn("body", F.sha2(F.col("id").cast("string"), 256)),
        DATE_PARTITION_COLUMNS,
    )
    for expected in ({day(1).date()}, set()):
        assert maintenance.compact(lake, "posts", day(2).date(), 200_000) == expected
    file_stats = (
        table.read()
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
        .collect()
    )
    assert all(150_000 < size < 250_000 for _, size, _ in file_stats)
    assert sum(count for *_, count in file_stats) == 20_000


def test_compaction_query_preserves_rows_with_one_file_per_closed_partition(
    spark, odd_folder
):
    result = upkeep.compaction(spark, odd_folder)
    assert_matches_sql(
        result.select(result.columns[:4]), upkeep.COMPACTED_DAYS_SQL, odd_folder
    )
    assert_same_rows(
        result.select(F.max("files_before") > 1, F.max("files_after")), [(True, 1)]
    )
