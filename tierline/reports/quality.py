"""Data quality reports on rows excluded from gold: nulls, duplicate keys and missing posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tierline.functions.names import (
    column,
    quote_identifier,
    quote_identifiers,
    unique_column_name,
)
from tierline.functions.rows import (
    fingerprint,
    all_not_null,
    null_column_names,
    sortable,
)
from tierline.functions.text import is_blank
from tierline.operators.dedup import latest_per_key, latest_row, latest_with_aggregates
from tierline.operators.skew import lookup_join, with_key_aggregates
from tierline.operators.split import clean_rows
from tierline.schemas import (
    INGESTION_DATE,
    INGESTION_TIME,
    content_columns,
    source_columns,
)

# Strings above this size are shuffled as their SHA-256 digest. The prefix byte never starts a
# valid UTF-8 string, so a digest cannot collide with an unhashed value.
_LONG_TEXT_BYTES = 200
_DIGEST_PREFIX = b"\xff"


def column_profile(history: DataFrame) -> DataFrame:
    """Compute each column's null, exact distinct and blank counts and max length in one scan."""
    profiles = (
        _profile_column(history.schema[name])
        for name in source_columns(history.columns)
    )
    return history.select(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def _profile_column(field: StructField) -> Column:
    value = column(field.name)
    distinct_key = sortable(field)
    blank_count = max_length = F.lit(None)
    if isinstance(field.dataType, StringType):
        digest = F.concat(F.lit(_DIGEST_PREFIX), F.unhex(F.sha2(value, 256)))
        is_long = F.octet_length(value) > _LONG_TEXT_BYTES
        distinct_key = F.when(is_long, digest).otherwise(value.cast("binary"))
        blank_count = F.count_if(is_blank(value))
        max_length = F.max(F.length(value))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(value)).alias("null_rows"),
        F.count_distinct(distinct_key).alias("distinct_values"),
        blank_count.cast("bigint").alias("blank_rows"),
        max_length.cast("int").alias("max_length"),
    )


def key_constraints(history: DataFrame, key: str = "id") -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and ties on the latest ingestion time.

    Rows are compared by SHA-256 digest to avoid shuffling their full content.
    """
    digest = fingerprint(
        name for name in history.columns if name not in (key, INGESTION_TIME)
    )
    key_stats = (
        history.select(column(key).alias("key"), INGESTION_TIME, digest.alias("digest"))
        .groupBy("key", INGESTION_TIME)
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
        .groupBy("key")
        .agg(
            F.sum("rows").alias("rows"),
            F.max_by("rows", INGESTION_TIME).alias("newest_rows"),
            F.max_by("differ", INGESTION_TIME).alias("conflicting"),
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "count(key) AS distinct_keys",
        "count(key) FILTER (WHERE rows > 1) AS repeated_keys",
        "coalesce(max(rows) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
        "count(key) FILTER (WHERE newest_rows > 1) AS tied_keys",
        "count(key) FILTER (WHERE conflicting) AS conflicting_keys",
    )


def duplicate_causes(history: DataFrame, key: str = "id") -> DataFrame:
    """Count superseded rows per day, classified by comparison with the latest row for their key."""
    cause = F.expr("""CASE WHEN key IS NULL THEN 'null_key'
                WHEN same_time THEN if(same_content, 'copy', 'conflict')
                ELSE if(same_content, 'resend', 'outdated') END""")
    duplicate_count = F.expr(
        "count(*) - int(bool_or(same_time AND same_day AND same_content))"
    )
    return (
        _compare_with_latest(history, key)
        .groupBy("key", INGESTION_DATE, cause.alias("cause"))
        .agg(duplicate_count.alias("duplicates"))
        .filter("duplicates > 0")
        .groupBy(INGESTION_DATE, "cause")
        .agg(F.sum("duplicates").alias("row_count"))
    )


def _compare_with_latest(history: DataFrame, key: str) -> DataFrame:
    """Flag whether each row's ingestion time, date and content match the latest row for its key."""
    with_latest = with_key_aggregates(
        history,
        [key],
        scatter_by=history.columns,
        latest=latest_row(history.schema, [key]),
    )
    equality_checks = [
        f"{name} <=> latest.{name}"
        for name in quote_identifiers(content_columns(history.columns, key))
    ]
    return with_latest.selectExpr(
        f"{quote_identifier(key)} AS key",
        "ingestion_date",
        "ingestion_time = latest.ingestion_time AS same_time",
        "ingestion_date = latest.ingestion_date AS same_day",
        f"{' AND '.join(equality_checks) or 'true'} AS same_content",
    )


def quarantine_reasons(history: DataFrame, key: str = "id") -> DataFrame:
    """Count quarantined rows, and those that superseded a valid row, by day and null column set."""
    required_columns = source_columns(history.columns)
    is_valid = all_not_null(required_columns)
    return (
        latest_with_aggregates(history, [key], has_valid_row=F.bool_or(is_valid))
        .filter(~is_valid)
        .groupBy(
            INGESTION_DATE, null_column_names(required_columns).alias("missing_columns")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("has_valid_row").alias("evicted_ids"),
        )
    )


def repair_proposals(history: DataFrame, key: str = "id") -> DataFrame:
    """Propose repairs for quarantined rows whose nulls can all be filled from their key's history.

    Each null is filled with the column's latest non-null value. Ties within a load resolve to the
    maximum value.
    """
    value_columns = content_columns(history.columns, key)

    def get_last_non_null(name: str) -> Column:
        value = F.struct(INGESTION_TIME, column(name).alias("value"))
        return F.max(F.when(F.isnotnull(quote_identifier(name)), value))["value"].alias(
            name
        )

    fill_column = unique_column_name("known", history.columns)
    latest = latest_with_aggregates(
        history.filter(all_not_null([key])),
        [key],
        **{fill_column: F.struct(*map(get_last_non_null, value_columns))},
    )
    return (
        latest.filter(~all_not_null(value_columns))
        .withColumn("repaired_columns", null_column_names(value_columns))
        .withColumns(
            {
                name: F.coalesce(
                    quote_identifier(name), f"{fill_column}.{quote_identifier(name)}"
                )
                for name in value_columns
            }
        )
        .filter(all_not_null(value_columns))
        .drop(fill_column)
    )


def _post_states(post_history: DataFrame) -> DataFrame:
    is_clean = all_not_null(source_columns(post_history.columns))
    return (
        latest_per_key(post_history)
        .select("id", is_clean)
        .toDF("postid", "post_is_clean")
    )


def find_orphan_comments(
    post_history: DataFrame, comment_history: DataFrame
) -> DataFrame:
    """Return clean comments whose parent post is missing or quarantined."""
    comments = clean_rows(comment_history).select(
        "id", "postid", "email", "ingestion_time"
    )
    post_states = _post_states(post_history)
    return (
        lookup_join(
            comments,
            post_states,
            ["postid"],
            "left",
            scatter_by=["id"],
            skewed_like=comment_history,
        )
        .filter("post_is_clean IS NOT TRUE")
        .selectExpr(
            *comments.columns,
            "if(post_is_clean IS NULL, 'post_missing', 'post_quarantined') AS cause",
        )
    )


def layer_reconciliation(
    post_history: DataFrame, comment_history: DataFrame
) -> DataFrame:
    """Count bronze comment rows per day by outcome: duplicate, quarantined, orphaned or credited.

    Comments are pre-aggregated by post and day to avoid skew on the join key.
    """
    post_id_if_clean = F.when(
        all_not_null(source_columns(comment_history.columns)), F.col("postid")
    )
    outcome_counts = (
        latest_per_key(comment_history)
        .groupBy(INGESTION_DATE, post_id_if_clean.alias("postid"))
        .agg(F.count("*").alias("rows"))
        .join(_post_states(post_history), "postid", "left")
        .groupBy(INGESTION_DATE)
        .agg(
            F.sum("rows").alias("latest_rows"),
            F.sum(F.when(F.isnull("postid"), F.col("rows"))).alias("quarantined_rows"),
            F.sum(F.when(F.col("post_is_clean"), F.col("rows"))).alias("credited_rows"),
        )
    )
    return (
        comment_history.groupBy(INGESTION_DATE)
        .agg(F.count("*").alias("bronze_rows"))
        .join(outcome_counts, INGESTION_DATE, "left")
        .fillna(0)
        .selectExpr(
            "ingestion_date",
            "bronze_rows",
            "bronze_rows - latest_rows AS duplicate_rows",
            "quarantined_rows",
            "latest_rows - quarantined_rows - credited_rows AS orphan_rows",
            "credited_rows",
        )
    )
