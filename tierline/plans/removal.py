"""Record deletion: roll back failed loads, erase accounts and propagate source deletes.

Only partitions containing deleted rows are rewritten. After a failure, rerun the same job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column, quote_identifiers, unique_column_name
from tierline.functions.text import commenter
from tierline.lakehouse import Lakehouse
from tierline.operators.screening import screen
from tierline.operators.skew import fits_broadcast, lookup_join
from tierline.operators.split import CLEAN, DESTINATIONS, QUARANTINE, SplitRules
from tierline.operators.temporal import covering_interval_join
from tierline.operators.unions import empty_dataframe
from tierline.plans.audit import audited
from tierline.plans.bronze import DATE_PARTITION_COLUMNS
from tierline.plans.gold import COUNT_CHANGES, aggregate
from tierline.plans.silver import CHANGES, current_run, refine, silver_table
from tierline.reports.fetches import find_deleted_records
from tierline.schemas import BRONZE, FAILED, INGESTION_TIME, SILVER, SUCCESS
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import invalidate_journal
from tierline.sources.responses import filter_by_table
from tierline.sources.tables import (
    Table,
    rebalance_by_partition,
    partition_values_column,
)
from tierline.staging import materialize, materialize_and_count, compute_aggregates

DELETIONS = "source_deletions"

# Adds a flag column with the given name to a DataFrame. The flag is null for rows to keep.
RowMarker = Callable[[DataFrame, str], DataFrame]

# Set while deletes from a bronze table may not have propagated to the downstream layers.
_ROLLBACK_PROPERTY = "tierline.rollbackUnfinished"
_ERASURE_PROPERTY = "tierline.erasureUnfinished"


@dataclass(frozen=True)
class DeleteCondition:
    """A condition that identifies rows to delete.

    screen: a shuffle-free prefilter that flags all matching rows, with possible false positives.
    confirm: flags exactly the matching rows. None if ``screen`` is already exact.
    """

    screen: RowMarker
    confirm: RowMarker | None = None

    @property
    def mark(self) -> RowMarker:
        return self.confirm or self.screen

    def __or__(self, other: DeleteCondition) -> DeleteCondition:
        confirm = (
            _combine_markers(self.mark, other.mark)
            if self.confirm or other.confirm
            else None
        )
        return DeleteCondition(_combine_markers(self.screen, other.screen), confirm)

    def divide(
        self, rows: DataFrame, partition_columns: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched and unmatched DataFrames.

        Unmatched rows keep their partitioning, except for prefilter false positives, which are
        rebalanced by ``partition_columns``.
        """
        flag = unique_column_name("doomed", rows.columns)
        columns = quote_identifiers(rows.columns)

        def split_by_flag(marked: DataFrame) -> list[DataFrame]:
            return [
                marked.filter(predicate(flag)).select(*columns)
                for predicate in (F.isnotnull, F.isnull)
            ]

        candidates, unmatched = split_by_flag(self.screen(rows, flag))
        if not self.confirm:
            return candidates, unmatched
        matched, false_positives = split_by_flag(self.confirm(candidates, flag))
        return matched, unmatched.unionByName(
            rebalance_by_partition(false_positives, *partition_columns)
        )


def _combine_markers(first: RowMarker, second: RowMarker) -> RowMarker:
    def mark(rows: DataFrame, flag: str) -> DataFrame:
        first_flag = unique_column_name("marked", [*rows.columns, flag])
        marked = second(first(rows, first_flag), flag)
        return marked.withColumn(flag, F.coalesce(first_flag, flag)).drop(first_flag)

    return mark


def delete_rows(
    table: Table,
    condition: DeleteCondition,
    before_delete: Callable[[DataFrame], object] | None = None,
    within: Column | None = None,
) -> int:
    """Delete the rows matching ``condition``, and return the number deleted.

    The remaining rows in the affected partitions are rewritten without a shuffle.

    before_delete: a callback that receives the matching rows before they are deleted.
    within: a predicate on partition columns that limits the delete to matching partitions.
    """
    stored = table.read(with_key_range=True)
    partition_columns = table.partition_columns()
    if within is not None:
        stored = stored.filter(within)
    matched, _ = condition.divide(stored)
    partition_values = matched.select(
        partition_values_column(partition_columns)
        .cast("array<string>")
        .alias("partition")
    )
    stats = compute_aggregates(
        partition_values, rows=F.count("*"), partitions=F.collect_set("partition")
    )
    if not stats["rows"]:
        return 0
    partitions = list(map(tuple, stats["partitions"]))
    if partition_columns:
        stored = stored.filter(
            partition_values_column(partition_columns).isin(
                *(F.lit(list(values)) for values in partitions)
            )
        )
    matched, retained = condition.divide(stored, partition_columns)
    if before_delete:
        before_delete(matched)
    if partition_columns:
        table.rewrite(retained, partition_columns, partitions)
    else:
        table.overwrite(retained)
    return stats["rows"]


def rolled_back_table(lake: Lakehouse, table_name: str) -> Table:
    return lake.bronze(f"{table_name}_rolled_back")


def roll_back_failed_loads(
    lake: Lakehouse, table_name: str, rules: SplitRules = SplitRules()
) -> int:
    """Move rows from failed loads to ``<table>_rolled_back``, rebuild silver and return the count.

    A load is considered failed if its ingestion time falls within a failed bronze run of the table
    and outside every successful one. Earlier versions of its records become current again.
    """
    table = lake.bronze(table_name)
    archive_table = rolled_back_table(lake, table_name)
    with audited(lake, BRONZE, f"{table_name}_rollback") as run:
        failed_loads, load_count = materialize_and_count(
            _find_failed_loads(lake, table_name)
        )
        archive_table.accommodate(table.read().schema, DATE_PARTITION_COLUMNS)

        def archive_rows(rows: DataFrame) -> None:
            is_archived = _match_values(
                archive_table.read().select(INGESTION_TIME), F.col(INGESTION_TIME)
            )
            _, unarchived = is_archived.divide(rows)
            archive_table.append(unarchived, DATE_PARTITION_COLUMNS)
            table.set_property(_ROLLBACK_PROPERTY, "true")

        in_failed_load = _match_distinct_values(
            failed_loads, load_count, F.col(INGESTION_TIME)
        )
        run.record_count = (
            delete_rows(table, in_failed_load, archive_rows) if load_count else 0
        )
    if table.get_property(_ROLLBACK_PROPERTY):
        refine(lake, table_name, rules=rules, run_id=current_run(lake, table_name))
        table.set_property(_ROLLBACK_PROPERTY, "")
    return run.record_count


def _find_failed_loads(lake: Lakehouse, table_name: str) -> DataFrame:
    loads = lake.bronze(table_name).read().select(INGESTION_TIME).distinct()
    runs = filter_by_table(lake.audit.read(), table_name).filter(
        F.col("layer") == BRONZE
    )
    runs = runs.filter(F.col("status").isin(SUCCESS, FAILED)).select(
        "start_time", "end_time", (F.col("status") == SUCCESS).alias("succeeded")
    )
    loads_with_status = covering_interval_join(
        loads,
        runs,
        [],
        at=INGESTION_TIME,
        start="start_time",
        end="end_time",
        value="succeeded",
    )
    return loads_with_status.filter("NOT succeeded").select(INGESTION_TIME)


def erase_accounts(
    lake: Lakehouse, requests: DataFrame, rules: Mapping[str, SplitRules] | None = None
) -> int:
    """Erase each requested ``userid`` from all layers, and return the deleted bronze row count.

    This deletes the account's profiles, all versions of any post it ever owned, and all versions of
    any comment that ever used one of its email addresses. Other users' comments on its posts are
    kept. Silver is then rebuilt with each table's ``rules``, followed by gold. Profiles are deleted
    last because they are the only link between an account and its comments.
    """

    def get_rules(name: str) -> SplitRules:
        return (rules or {}).get(name, SplitRules())

    def rebuild_silver(name: str) -> None:
        refine(lake, name, rules=get_rules(name), run_id=current_run(lake, name))

    profiles = lake.bronze("profiles")
    with audited(lake, BRONZE, "account_erasure") as run:
        user_ids = materialize(requests.select("userid").dropna().distinct())
        emails = (
            profiles.read().join(user_ids, "userid", "semi").select(commenter("email"))
        )
        by_user = _match_values(user_ids, F.col("userid"))
        by_email = _match_values(emails, commenter("email"))
        deleted_counts = run_concurrently(
            lake.spark,
            partial(_erase_records, lake, "posts", by_user, get_rules("posts")),
            partial(_erase_records, lake, "comments", by_email, get_rules("comments")),
        )
        tables = [lake.bronze("posts"), lake.bronze("comments")]
        if any(table.get_property(_ERASURE_PROPERTY) for table in tables):
            run_concurrently(
                lake.spark, *(partial(rebuild_silver, table.name) for table in tables)
            )
            _clear_journal(lake.gold(COUNT_CHANGES))
            aggregate(lake)
            for table in tables:
                table.set_property(_ERASURE_PROPERTY, "")
        run.record_count = sum(deleted_counts) + delete_rows(profiles, by_user)
    return run.record_count


def _erase_records(
    lake: Lakehouse, table_name: str, by_author: DeleteCondition, rules: SplitRules
) -> int:
    """Delete the authors' rows, and all rows sharing their ids, from every table with copies.

    If a silver rebuild with ``rules`` is pending, skip the data that it will overwrite.
    """
    history = lake.bronze(table_name)
    author_rows, _ = by_author.divide(history.read())
    ids, id_count = materialize_and_count(author_rows.select("id").distinct())
    condition = by_author | _match_values(ids, F.col("id"))
    if id_count:
        history.set_property(_ERASURE_PROPERTY, "true")
        _clear_journal(silver_table(lake, table_name, CHANGES))
    pending_overwrites = ()
    if history.get_property(_ERASURE_PROPERTY):
        pending_overwrites = (
            DESTINATIONS if rules.keep_duplicates else (CLEAN, QUARANTINE)
        )

    def delete_from_bronze(suffix: str) -> None:
        if (table := lake.bronze(f"{table_name}_{suffix}")).exists():
            delete_rows(table, condition)

    def delete_from_silver(destination: str) -> None:
        if not (table := silver_table(lake, table_name, destination)).exists():
            return
        if destination not in pending_overwrites or not (
            partition_columns := table.partition_columns()
        ):
            delete_rows(table, condition)
        elif destination != CLEAN:
            is_current_run = column(partition_columns[0]).eqNullSafe(
                current_run(lake, table_name)
            )
            delete_rows(table, condition, within=~is_current_run)

    run_concurrently(
        lake.spark,
        *(partial(delete_from_bronze, suffix) for suffix in ("rolled_back", "late")),
        *(partial(delete_from_silver, destination) for destination in DESTINATIONS),
    )
    return delete_rows(history, condition)


def _match_values(lookup_df: DataFrame, value: Column) -> DeleteCondition:
    """Match rows whose ``value`` is in the single-column ``lookup_df``. Nulls never match."""
    return _match_distinct_values(
        *materialize_and_count(lookup_df.toDF("value").dropna().distinct()), value
    )


def _match_distinct_values(
    lookup_df: DataFrame, count: int, value: Column
) -> DeleteCondition:
    """Like ``_match_values``, for a lookup already deduplicated, materialized and counted."""
    lookup_rows = count if lookup_df.dtypes[0][1] != "string" else None

    def mark(rows: DataFrame, flag: str) -> DataFrame:
        join_key = unique_column_name("value", [*rows.columns, flag])
        flagged = lookup_df.toDF(join_key).withColumn(flag, F.lit(True))
        keyed = rows.withColumn(join_key, value)
        return lookup_join(
            keyed, flagged, [join_key], "left", scatter_by=[], lookup_rows=lookup_rows
        ).drop(join_key)

    if lookup_rows is not None and fits_broadcast(lookup_df.sparkSession, lookup_rows):
        return DeleteCondition(mark)
    return DeleteCondition(
        lambda rows, flag: screen(rows, [value], lookup_df, count, flag), mark
    )


def _clear_journal(journal: Table) -> None:
    if journal.exists():
        invalidate_journal(journal)
        journal.overwrite_scratch(empty_dataframe(journal.spark, journal.read().schema))


def sync_deletions(
    lake: Lakehouse,
    responses: DataFrame,
    table_names: Sequence[str] = ("posts", "comments"),
) -> DataFrame:
    """Rebuild the clean tables without records deleted at the source, and return the deletions.

    ``responses`` must be the full fetch history. Bronze retains the history of deleted records,
    and the silver table ``source_deletions`` records when each was last seen.
    """
    deletions = lake.silver(DELETIONS)
    with audited(lake, SILVER, DELETIONS) as run:
        table_responses = responses.filter(F.col("table_name").isin(*table_names))
        run.record_count = deletions.overwrite(find_deleted_records(table_responses))

    def refine_without_deleted(name: str) -> None:
        refine(lake, name, deleted=filter_by_table(deletions.read(), name).select("id"))

    run_concurrently(
        lake.spark, *(partial(refine_without_deleted, name) for name in table_names)
    )
    return deletions.read()
