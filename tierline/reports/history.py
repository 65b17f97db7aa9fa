"""Reports on record ingestion and changes, derived from the append-only history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifier, quote_identifiers
from tierline.functions.rows import all_not_null
from tierline.functions.times import seconds_between
from tierline.operators.dedup import latest_per_key, latest_row, latest_with_aggregates
from tierline.operators.skew import HotKeys, lookup_join
from tierline.operators.split import clean_rows
from tierline.operators.timeline import (
    SkewAwareWindow,
    over_following_rows,
    nearest,
    total,
)
from tierline.schemas import INGESTION_DATE, INGESTION_TIME, content_columns


def clean_as_of(history: DataFrame, as_of_date: date, key: str = "id") -> DataFrame:
    """Return the clean rows as of the end of ``as_of_date``. Later partitions are pruned."""
    return clean_rows(history.filter(F.col(INGESTION_DATE) <= as_of_date), [key])


def change_feed(history: DataFrame, since: date, key: str = "id") -> DataFrame:
    """Return the clean table's net inserts, updates and deletes on or after ``since``.

    One aggregation computes both the old and new state, avoiding a join. Records re-ingested with
    identical content are not reported as changes.
    """
    columns = content_columns(history.columns, key)

    def content_if_clean(state: str) -> Column:
        values = [f"{state}.{name}" for name in quote_identifiers(columns)]
        return F.when(
            reduce(and_, map(F.isnotnull, [state, *values])), F.struct(*values)
        )

    states = (
        history.filter(all_not_null([key]))
        .groupBy(quote_identifier(key))
        .agg(
            latest_row(
                history.schema, [key], among=F.col(INGESTION_DATE) < since
            ).alias("old"),
            latest_row(history.schema, [key]).alias("new"),
        )
    )
    change_type = F.when(F.isnull("old"), "insert").when(F.isnull("new"), "delete")
    return (
        states.withColumns({state: content_if_clean(state) for state in ("old", "new")})
        .filter("old IS DISTINCT FROM new")
        .select(
            quote_identifier(key),
            change_type.otherwise("update").alias("change_type"),
            *(
                F.col(f"{state}.{quote_identifier(name)}").alias(f"{state}_{name}")
                for state in ("old", "new")
                for name in columns
            ),
        )
    )


def _loads(history: DataFrame, key: str) -> tuple[DataFrame, SkewAwareWindow]:
    """Return one row per non-null key and ingestion time, and a per-key window ordered by time."""
    keyed_rows = history.filter(all_not_null([key]))
    window = SkewAwareWindow(keyed_rows, [key], [INGESTION_TIME])
    return latest_per_key(window.colocate(keyed_rows), [key, INGESTION_TIME]), window


def versions(history: DataFrame, key: str = "id") -> DataFrame:
    """Return SCD Type 2 versions of each record, merging consecutive loads with equal content."""
    columns = quote_identifiers(content_columns(history.columns, key))
    content = F.struct(*columns)
    row_count = total(F.lit(1))
    loads, window = _loads(history, key)
    with_previous = window.scan(
        loads, previous=nearest(content), later_loads=over_following_rows(row_count)
    )
    version_starts = with_previous.filter(~content.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    numbered_versions = window.scan(
        version_starts,
        earlier_versions=row_count,
        successor=over_following_rows(nearest(F.struct(INGESTION_TIME, "later_loads"))),
    )
    return numbered_versions.selectExpr(
        quote_identifier(key),
        "int(earlier_versions + 1) AS version_no",
        *columns,
        "ingestion_time AS valid_from",
        "successor.ingestion_time AS valid_to",
        "later_loads - coalesce(successor.later_loads, -1) AS loads",
    )


def quarantine_periods(history: DataFrame, key: str = "id") -> DataFrame:
    """Return each record's periods of consecutive invalid loads, ending at the next valid load."""
    loads, window = _loads(history, key)
    valid_at = F.when(
        all_not_null(content_columns(history.columns, key)), F.col(INGESTION_TIME)
    )
    load_validity = loads.select(
        quote_identifier(key), INGESTION_TIME, valid_at.alias("valid_at")
    )
    valid_load = nearest(F.col("valid_at"))
    return (
        window.scan(
            load_validity,
            clean_at=valid_load,
            released_at=over_following_rows(valid_load),
        )
        .filter("valid_at IS NULL")
        .groupBy(quote_identifier(key), "released_at")
        .agg(
            F.min(INGESTION_TIME).alias("entered_at"),
            F.count("*").alias("bad_loads"),
            F.bool_or(F.isnotnull("clean_at")).alias("was_clean"),
        )
        .select(
            quote_identifier(key), "entered_at", "released_at", "bad_loads", "was_clean"
        )
    )


def daily_volume(history: DataFrame, key: str = "id") -> DataFrame:
    """Count rows, loads, distinct ids and new ids per ingestion date.

    The number of calendar days bounds both the dates collected per id and the running-total window.
    """
    volume = history.groupBy(INGESTION_DATE).agg(
        F.count("*").alias("row_count"), F.count_distinct(INGESTION_TIME).alias("loads")
    )
    id_counts = (
        history.filter(all_not_null([key]))
        .groupBy(quote_identifier(key))
        .agg(F.sort_array(F.collect_set(INGESTION_DATE)).alias("days"))
        .select(F.posexplode("days").alias("earlier_days", INGESTION_DATE))
        .groupBy(INGESTION_DATE)
        .agg(
            F.count("*").alias("distinct_ids"),
            F.count_if(F.col("earlier_days") == 0).alias("new_ids"),
        )
    )
    counts = volume.join(id_counts, INGESTION_DATE, "left").fillna(0)
    return counts.withColumn(
        "known_ids", F.sum("new_ids").over(Window.orderBy(INGESTION_DATE))
    )


def deduplicate_resubmissions(
    history: DataFrame,
    key_columns: Sequence[str],
    text_column: str,
    id_column: str = "id",
) -> DataFrame:
    """Return the latest row per ``key_columns`` and text, with row and distinct id counts.

    Counting distinct ids takes two shuffles, which only hot keys need. If ``key_columns`` has no
    hot keys, neither does the full key, so skew detection skips the text and it is read only once.
    """
    keys = [*key_columns, text_column]
    if not HotKeys.find(history, quote_identifiers(key_columns)):
        history = history.repartition(*quote_identifiers(keys))
    return latest_with_aggregates(
        history,
        keys,
        row_count=F.count("*"),
        distinct_ids=F.count_distinct(quote_identifier(id_column)),
    )


def find_late_arriving_posts(
    post_history: DataFrame, comment_history: DataFrame
) -> DataFrame:
    """Return posts first ingested after some of their comments, with the longest delay for each."""
    first_ingested_at = F.min(INGESTION_TIME)
    posts = (
        post_history.groupBy("id")
        .agg(first_ingested_at)
        .toDF("postid", "post_arrived_at")
    )
    comments = comment_history.dropna(subset=["id", "postid"]).select(
        "id", "postid", INGESTION_TIME
    )
    return (
        lookup_join(comments, posts, ["postid"], scatter_by=["id"])
        .filter("ingestion_time < post_arrived_at")
        .groupBy("postid", "post_arrived_at")
        .agg(
            F.count_distinct("id").alias("early_comments"),
            seconds_between(first_ingested_at, "post_arrived_at").alias(
                "longest_wait_seconds"
            ),
        )
    )
