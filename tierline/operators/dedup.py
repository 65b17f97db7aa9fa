"""Deduplicate rows by selecting the latest record for each key.

All rows in a load share one ingestion time, so the timestamp alone cannot rank them. Ties are
broken by the other columns in name order, descending with nulls last. This is a total order, so
results are deterministic regardless of partitioning. Null keys are treated as a single key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.names import (
    quote_identifier,
    quote_identifiers,
    unique_column_name,
)
from tierline.functions.rows import is_orderable, sortable
from tierline.operators.skew import HotKeys
from tierline.schemas import INGESTION_TIME, get_lineage_columns
from tierline.session import shuffle_partitions

# Reserved salt that groups the top rows from all of a key's salt buckets for the final ranking.
_FINAL = -1


def recency_columns(
    columns: Sequence[str], keys: Sequence[str], tie_break: Sequence[str] = ()
) -> list[str]:
    """Return the columns that rank rows within a key, in priority order with lineage last."""
    lineage = get_lineage_columns(columns)
    sorted_columns = sorted(
        columns, key=lambda name: (name in lineage, name.lower(), name)
    )
    non_key_columns = [
        name for name in [*tie_break, *sorted_columns] if name not in keys
    ]
    return list(dict.fromkeys([INGESTION_TIME, *non_key_columns]))


def _sortable_columns(schema: StructType, names: Sequence[str]) -> list[Column]:
    return [sortable(schema[name]) for name in names]


def _is_top_ranked(
    partition_cols: Sequence[Column | str], order_cols: Sequence[Column]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(
        *(col.desc() for col in order_cols)
    )
    return F.row_number().over(window) == 1


def latest_per_key(
    rows: DataFrame, keys: Sequence[str] = ("id",), tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each key.

    Spark keeps one row per key in each task before the shuffle, so hot keys add no extra cost.
    """
    schema = rows.schema
    is_latest = unique_column_name("is_latest", rows.columns)
    order_cols = _sortable_columns(
        schema, recency_columns(schema.names, keys, tie_break)
    )
    flagged_df = rows.withColumn(
        is_latest, _is_top_ranked(_sortable_columns(schema, keys), order_cols)
    )
    return flagged_df.filter(is_latest).drop(is_latest)


def latest_row(
    schema: StructType, keys: Sequence[str], among: Column | None = None
) -> Column:
    """Build an aggregate that returns the non-key columns of a key's latest row as a struct.

    ``among`` filters the rows considered; the result is null if no row matches.
    """
    names = recency_columns(schema.names, keys)
    sort_key = F.struct(*_sortable_columns(schema, names))
    if among is not None:
        sort_key = F.when(among, sort_key)
    return (
        F.max(sort_key)
        if is_orderable(schema)
        else F.max_by(F.struct(*quote_identifiers(names)), sort_key)
    )


def latest_with_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, with ``aggregates`` over all of its rows appended."""
    latest_col = unique_column_name("latest", [*rows.columns, *aggregates])
    aggregated_df = rows.groupBy(*quote_identifiers(keys)).agg(
        latest_row(rows.schema, keys).alias(latest_col),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = (
        (
            quote_identifier(name)
            if name in keys
            else f"{latest_col}.{quote_identifier(name)}"
        )
        for name in rows.columns
    )
    return aggregated_df.select(*columns, *aggregates)


def mark_latest(
    rows: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    tie_break: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
    range_partition_by: Column | None = None,
) -> DataFrame:
    """Return all rows with a new ``flag_col`` column, true for exactly one latest row per key.

    Non-skewed keys are shuffled once. Hot keys are salted and ranked in two stages, so only the top
    row of each salt bucket reaches the key's final task. Pass ``hot_keys`` if already known.

    range_partition_by: an expression derived from the keys. Each task gets one range of its values.
    """
    key_cols = _sortable_columns(rows.schema, keys)
    order_cols = _sortable_columns(
        rows.schema, recency_columns(rows.columns, keys, tie_break)
    )
    if hot_keys is None:
        hot_keys = HotKeys.find(rows, key_cols)

    range_col = unique_column_name("place", [*rows.columns, flag_col])
    use_ranges = range_partition_by is not None
    if use_ranges:
        rows, key_cols = rows.withColumn(range_col, range_partition_by), [
            F.col(range_col),
            *key_cols,
        ]
    non_skewed_df = rows.filter(~hot_keys.is_hot)
    if use_ranges:
        non_skewed_df = non_skewed_df.repartitionByRange(range_col)
    non_skewed_df = non_skewed_df.withColumn(
        flag_col, _is_top_ranked(key_cols, order_cols)
    ).drop(range_col)
    if not hot_keys:
        return non_skewed_df

    salt_col = unique_column_name("piece", rows.columns)
    is_top_col = unique_column_name("won", rows.columns)

    def rank_within_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Fix the partition count: duplicates compress so well that AQE would coalesce the buckets.
        num_partitions = shuffle_partitions(rows.sparkSession)
        salted_df = df.withColumn(salt_col, salt)
        repartition = (
            salted_df.repartitionByRange if use_ranges else salted_df.repartition
        )
        return repartition(num_partitions, *key_cols, salt_col).withColumn(
            is_top_col, _is_top_ranked([*key_cols, salt_col], order_cols)
        )

    partial_df = rank_within_salt(
        rows.filter(hot_keys.is_hot), hot_keys.salt(order_cols)
    )
    final_df = rank_within_salt(
        partial_df, F.when(F.col(is_top_col), _FINAL).otherwise(F.col(salt_col))
    )
    skewed_df = final_df.withColumn(
        flag_col, F.col(is_top_col) & (F.col(salt_col) == _FINAL)
    )
    return non_skewed_df.unionByName(skewed_df.drop(salt_col, is_top_col, range_col))
