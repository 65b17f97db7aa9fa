"""Helpers shared by multiple queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.lakehouse import Lakehouse
from tierline.operators.skew import ensure_parallelism
from tierline.operators.unions import union_with_label
from tierline.plans.bronze import LoadedEndpoint
from tierline.plans.gold import GoldTables
from tierline.session import run_concurrently
from tierline.sources.data_folder import DataFolder


def lake_with_history(data: DataFolder, *table_names: str) -> Lakehouse:
    """Create a scratch lakehouse that reads the given bronze tables in place from the folder."""
    lake = Lakehouse.scratch(data.spark)
    for name in table_names:
        data.attach(f"bronze_{name}", lake.bronze(name))
    return lake


def repartition_responses(data: DataFolder) -> DataFrame:
    return ensure_parallelism(data.responses, "response_id")


def union_post_and_comment_reports(
    data: DataFolder, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on bronze posts and comments and union the results, labeled by ``table_name``."""
    posts_df, comments_df = run_concurrently(
        data.spark, partial(report_fn, data.posts), partial(report_fn, data.comments)
    )
    return union_with_label("table_name", {"posts": posts_df, "comments": comments_df})


def union_endpoint_reports(
    lake: Lakehouse,
    endpoints: Sequence[LoadedEndpoint],
    report_fn: Callable[[LoadedEndpoint], DataFrame],
    schema_ddl: str,
) -> DataFrame:
    """Run a report per endpoint, combining the results in a table to keep the query plan small."""
    report_table = lake.config("endpoint_report")
    report_table.create(StructType.fromDDL(f"table_name string, {schema_ddl}"))

    def insert_report(endpoint: LoadedEndpoint) -> None:
        report_table.insert(
            report_fn(endpoint).withColumn("table_name", F.lit(endpoint.name))
        )

    run_concurrently(
        lake.spark, *(partial(insert_report, endpoint) for endpoint in endpoints)
    )
    return report_table.read()


def union_gold_tables(gold: GoldTables) -> DataFrame:
    """Union the three gold tables into ``gold_table, key_id, total`` rows."""
    tables = {name: df.toDF("key_id", "total") for name, df in gold._asdict().items()}
    return union_with_label("gold_table", tables)
