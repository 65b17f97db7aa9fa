"""Streaming jobs that update the bronze, silver and gold layers without dropping late data.

They write to the same tables as the batch jobs, so streaming and batch runs can alternate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierline.functions.names import unique_column_name
from tierline.functions.rows import fingerprint
from tierline.functions.runs import failed
from tierline.lakehouse import Lakehouse
from tierline.operators.skew import fits_broadcast
from tierline.operators.unions import union_all
from tierline.plans.audit import append_audit_rows, create_audit_table
from tierline.plans.bronze import DATE_PARTITION_COLUMNS, corrupt_table, fetch_outcomes
from tierline.plans.gold_refresh import refresh_comments_per_post, refresh_gold
from tierline.plans.silver import set_aside
from tierline.plans.silver_merge import merge_increment
from tierline.schemas import COMMENT_SCHEMA, ID_FIELDS, POST_SCHEMA, source_columns
from tierline.session import run_concurrently
from tierline.sources.landing import corrupt_lines, valid_records, parse_lines
from tierline.sources.responses import ParsedResponses, filter_by_table
from tierline.staging import cached, materialize, materialize_and_count, release
from tierline.streaming.sinks import SinkConfig

POSTS_AND_COMMENTS = {"posts": POST_SCHEMA, "comments": COMMENT_SCHEMA}


def ingest_responses(
    lake: Lakehouse,
    responses: DataFrame,
    sinks: SinkConfig,
    endpoints: Mapping[str, StructType] = POSTS_AND_COMMENTS,
) -> StreamingQuery:
    """Append each endpoint's records to its bronze table and audit responses that fail to load."""
    create_audit_table(lake)

    def load_batch(batch: DataFrame, increment_id: str) -> None:
        load_tasks = (
            partial(_load_endpoint, lake, batch, name, schema, increment_id)
            for name, schema in endpoints.items()
        )
        run_concurrently(lake.spark, *load_tasks)

    endpoint_responses = responses.filter(F.col("table_name").isin(*endpoints))
    return sinks.for_each_batch(endpoint_responses, "bronze", load_batch)


def _load_endpoint(
    lake: Lakehouse, batch: DataFrame, name: str, schema: StructType, increment_id: str
) -> None:
    parsed = ParsedResponses(filter_by_table(batch, name), schema, ID_FIELDS)
    failures = fetch_outcomes(parsed.verdicts()).filter(failed())
    with cached(parsed.rows):
        run_concurrently(
            lake.spark,
            partial(
                lake.bronze(name).append,
                parsed.records(lineage=True),
                DATE_PARTITION_COLUMNS,
                increment_id,
            ),
            partial(append_audit_rows, lake, failures, f"{increment_id}-{name}"),
        )


def drop_resends(
    lake: Lakehouse, table_name: str, rows: DataFrame, sinks: SinkConfig
) -> StreamingQuery:
    """Deduplicate a stream, appending each record version to bronze the first time it is seen.

    ``<table>_digests`` stores one hash per version instead of the full record. Duplicates within a
    batch are combined before the shuffle, and small batches are broadcast to avoid shuffling the
    stored digests.
    """
    digest_col = unique_column_name("version", rows.columns)
    hashed_df = rows.withColumn(digest_col, fingerprint(source_columns(rows.columns)))
    bronze_table = lake.bronze(table_name)
    digest_table = lake.bronze(f"{table_name}_digests")
    digest_table.accommodate(hashed_df.select(digest_col).schema)

    def append_new_versions(batch: DataFrame, increment_id: str) -> None:
        deduplicated_df, row_count = materialize_and_count(
            batch.dropDuplicates([digest_col])
        )
        seen_digests = digest_table.read()
        if fits_broadcast(lake.spark, row_count):
            seen_digests = seen_digests.join(
                F.broadcast(deduplicated_df.select(digest_col)), digest_col, "semi"
            )
        new_df = materialize(deduplicated_df.join(seen_digests, digest_col, "anti"))
        bronze_table.append(
            new_df.drop(digest_col), DATE_PARTITION_COLUMNS, increment_id
        )
        digest_table.append(new_df.select(digest_col), load_id=increment_id)
        release(deduplicated_df, new_df)

    return sinks.for_each_batch(hashed_df, table_name, append_new_versions)


def keep_silver_current(
    lake: Lakehouse,
    table_name: str,
    rows: DataFrame,
    sinks: SinkConfig,
    keys: Sequence[str] = ("id",),
) -> StreamingQuery:
    """Merge each micro-batch into the silver tables.

    Keys move between the clean and quarantine tables, and each superseded row is appended to the
    duplicates table once.
    """
    merge_batch = partial(
        merge_increment, lake, table_name, keys=keys, keep_duplicates=True
    )
    return sinks.for_each_batch(rows, f"{table_name}_silver", merge_batch)


def keep_gold_current(
    lake: Lakehouse,
    posts: DataFrame,
    comments: DataFrame,
    sinks: SinkConfig,
    land: bool = False,
) -> StreamingQuery:
    """Update silver and the three gold tables from streams of bronze posts and comments.

    Both streams feed one query, so gold has a single writer and stays consistent with both inputs.
    If ``land`` is true, the rows are first appended to the bronze tables.
    """

    def process_batch(batch: DataFrame, increment_id: str) -> None:
        def append_to_bronze(name: str, rows: DataFrame) -> None:
            lake.bronze(name).append(
                rows, DATE_PARTITION_COLUMNS, increment_id, from_files=True
            )

        new_comments = batch.filter("comment IS NOT NULL").select("comment.*")
        with cached(batch.filter("post IS NOT NULL").select("post.*")) as new_posts:
            if land:
                run_concurrently(
                    lake.spark,
                    partial(append_to_bronze, "posts", new_posts),
                    partial(append_to_bronze, "comments", new_comments),
                )
            refresh_gold(lake, new_posts, new_comments, increment_id)

    streams = [
        posts.selectExpr("struct(*) AS post"),
        comments.selectExpr("struct(*) AS comment"),
    ]
    return sinks.for_each_batch(union_all(streams), "gold", process_batch)


def refine_landed_comments(
    lake: Lakehouse, lines: DataFrame, sinks: SinkConfig
) -> StreamingQuery:
    """Load a ``landed_at, raw_line`` stream into bronze and silver, and refresh comments per post."""
    bronze_table = lake.bronze("comments")
    corrupt_lines_table = corrupt_table(lake, "comments")

    def process_batch(parsed_df: DataFrame, increment_id: str) -> None:
        with cached(parsed_df):
            run_concurrently(
                lake.spark,
                partial(
                    bronze_table.append,
                    valid_records(parsed_df),
                    DATE_PARTITION_COLUMNS,
                    increment_id,
                ),
                partial(
                    set_aside,
                    corrupt_lines_table,
                    corrupt_lines(parsed_df),
                    increment_id,
                ),
                partial(
                    refresh_comments_per_post,
                    lake,
                    valid_records(parsed_df),
                    increment_id,
                ),
            )

    return sinks.for_each_batch(
        parse_lines(lines, COMMENT_SCHEMA, F.col("landed_at")), "landing", process_batch
    )
