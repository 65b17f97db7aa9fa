"""Tests for table writes: schema evolution, partition overwrites, and keyed upserts and deletes."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import frame
from tests.settings import overridden
from tests.traffic import BODY_BYTES, make_large_posts, traffic
from tierline.locations import Location
from tierline.sources.keyed_tables import KeyedTable
from tierline.sources.tables import Table
from tierline.sources.widening import SchemaConflictError


@pytest.fixture
def table(lake):
    return lake.bronze("things")


def test_three_part_names_are_used_only_if_catalog_exists(lake):
    assert str(replace(lake, catalog="logs").silver("t")) == "`logs_silver`.`t`"
    assert (
        str(replace(lake, catalog="spark_catalog").gold("t"))
        == "`spark_catalog`.`gold`.`t`"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_adds_columns_without_rewriting_files(spark, lake, file_format):
    table = replace(lake, format=file_format).bronze("things")
    assert (
        table.append(frame(spark, "a int, part int", [(1, 1), (2, 2)]), ["part"]) == 2
    )
    old_files = set(table.read().inputFiles())
    table.append(frame(spark, "part int, tags array<string>", [(1, ["x"])]), ["part"])
    assert old_files < set(table.read().inputFiles())
    expected = [(1, None, 1), (2, None, 2), (None, ["x"], 1)]
    assert_same_rows(table.read().select("a", "tags", "part"), expected)


def test_append_from_files_shuffles_only_to_avoid_small_files(spark, lake, table):
    posts_table = lake.bronze("posts")
    posts_df = make_large_posts(spark, range(1_000), 1)
    with traffic(spark) as io_metrics:
        assert (
            posts_table.append(posts_df, ["ingestion_date"], from_files=True) == 1_000
        )
    assert io_metrics.shuffled_bytes < 10 * BODY_BYTES
    assert_same_rows(posts_table.read(), posts_df)
    fragmented_df = spark.range(0, 100, 1, 20).withColumn("part", F.col("id") % 2)
    assert table.append(fragmented_df, ["part"], from_files=True) == 100
    assert len(table.read().inputFiles()) == 2


def test_rejects_type_change_without_modifying_table(spark, table):
    table.append(frame(spark, "a int", [(1,)]))
    with pytest.raises(SchemaConflictError, match="'a' .* from int to string"):
        table.overwrite(frame(spark, "b int, a string", [(1, "x")]))
    assert_same_rows(table.read(), [(1,)])


def test_replace_partition_rejects_unpartitioned_table(spark, table):
    table.append(spark.range(1))
    with pytest.raises(SchemaConflictError, match="not partitioned"):
        table.replace_partition(spark.range(1), "run", "1")


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_partition_overwrites_even_with_empty_input(spark, table, session_mode):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        for run_id, count in [("it's {1}/x", 1), ("2", 5), ("it's {1}/x", 2), ("2", 0)]:
            assert table.replace_partition(spark.range(count), "run", run_id) == count
    assert_same_rows(table.read(), [(0, "it's {1}/x"), (1, "it's {1}/x")])


def test_self_overwrite_rewrites_or_empties_only_selected_partitions(spark, table):
    table.append(
        frame(spark, "a int, part int", [(1, 1), (2, 1), (3, 2), (4, 3)]), ["part"]
    )
    untouched_files = [path for path in table.read().inputFiles() if "part=3" in path]
    assert (
        table.replace_partitions(table.read().filter("a IN (2, 4)"), "part", [1, 2])
        == 1
    )
    assert_same_rows(table.read(), [(2, 1), (4, 3)])
    assert set(untouched_files) < set(table.read().inputFiles())


def test_upserts_and_deletes_rows_by_key(spark, table, either_size):
    def make_df(*rows):
        return frame(spark, "id bigint, value string", rows)

    keyed = KeyedTable(table, make_df().schema, ["id"])
    initial_df = make_df((1, "kept"), (2, "old"), (None, "old"), (2**40, "gone"))
    keyed.replace(keyed.keys_of(initial_df), initial_df)
    changes_df = make_df((2, "new"), (None, "new"), (3, "new"), (2**40, None))
    assert_same_rows(keyed.matching(changes_df), initial_df.filter("value != 'kept'"))
    keyed.replace(keyed.keys_of(changes_df), changes_df.dropna(subset="value"))
    expected = [(1, "kept"), (2, "new"), (3, "new"), (None, "new")]
    assert_same_rows(keyed.read(), expected)


def test_growing_key_range_is_split_without_data_loss(spark, table):
    start_id = 2**60 + 1
    sizes = [1_500, 1_500, 30_000, 9_000]
    for index, size in enumerate(sizes):
        batch_df = spark.range(
            start_id + sum(sizes[:index]), start_id + sum(sizes[:index]) + size
        )
        keyed = KeyedTable(table, batch_df.schema, ["id"])
        keyed.replace(keyed.keys_of(batch_df), batch_df)
    all_keys_df = spark.range(start_id, start_id + sum(sizes))
    assert len(table.partitions()) > 8
    assert (
        keyed.matching(all_keys_df).distinct().count()
        == table.read().count()
        == sum(sizes)
    )


def test_small_upserts_keep_file_count_bounded(spark, table):
    keyed = KeyedTable(table, spark.range(0).schema, ["id"])
    for key in range(9):
        keyed.replace(
            keyed.keys_of(spark.range(key, key + 1)), spark.range(key, key + 1)
        )
    assert_same_rows(table.read(), spark.range(9))
    assert len(table.read().inputFiles()) <= 6


def test_keyed_table_rejects_different_key_and_unpartitioned_write(spark, table):
    df = frame(spark, "id long, other long", [(1, 2)])
    KeyedTable(table, df.schema, ["id"]).overwrite(df)
    with pytest.raises(SchemaConflictError, match="other"):
        KeyedTable(table, df.schema, ["other"]).matching(df)
    with pytest.raises(SchemaConflictError, match="not partitioned"):
        table.overwrite(df)


@pytest.mark.parametrize("layout", [[], ["part"]], ids=["plain", "partitioned"])
def test_failed_overwrite_preserves_existing_rows(spark, table, layout):
    df = spark.range(10).withColumn("part", F.col("id") % 3)
    table.overwrite(df, layout)
    failing_df = df.withColumn(
        "id", F.expr("if(id = 9, raise_error('lost'), id + 100)")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df, layout)
    assert_same_rows(table.read(), df)
    assert table.overwrite(table.read().filter("id = 4"), layout) == 1
    assert_same_rows(
        spark.read.parquet(f"{table.namespace_location}/things*"), [(4, 1)]
    )


def test_retry_completes_partial_load_idempotently(spark, table, monkeypatch):
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    table.append(df.filter("id = 1"), ["part"])
    assert table.append(df.filter("id < 0"), ["part"], load_id="night/1") == 0
    original_merge_into = Location.merge_into

    def failing_merge_into(source, target):
        if source.uri.endswith("part=1"):
            raise OSError("lost the connection")
        original_merge_into(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "merge_into", failing_merge_into)
        table.append(df, ["part"], load_id="night/1")
    assert [table.append(df, ["part"], load_id="night/1") for _ in range(2)] == [6, 6]
    assert_same_rows(table.read(), df.union(df.filter("id = 1")))


@pytest.mark.parametrize("layout", [[], ["part"]], ids=["plain", "partitioned"])
def test_adds_nested_fields_without_rewrite_and_rejects_type_changes(
    spark, table, layout
):
    def make_df(field_ddl: str, value: dict):
        return frame(
            spark,
            f"o struct<items: array<struct<{field_ddl}>>>, part int",
            [(value, 1)],
        )

    table.append(make_df("a: int", {"items": [{"a": 1}]}), layout)
    old_files = set(table.read().inputFiles())
    table.append(make_df("b: string", {"items": [{"b": "x"}]}), layout)
    with pytest.raises(SchemaConflictError, match="'o.items.a' .* from int to string"):
        table.append(make_df("a: string", {"items": []}), layout)
    assert old_files < set(table.read().inputFiles())
    assert_same_rows(table.read().select(F.inline("o.items")), [(1, None), (None, "x")])


def test_table_format_skips_retry_of_last_load(spark, table, monkeypatch):
    monkeypatch.setattr(Table, "_is_plain_files", False)
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    assert [table.append(df, ["part"], load_id="night 1") for _ in range(2)] == [4, 4]
    assert_same_rows(table.read(), df)
    assert sorted(table.partitions()) == [("0",), ("1",)]
