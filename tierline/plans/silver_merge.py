"""Incrementally merge new bronze rows into the silver layer.

The result matches a full rebuild regardless of the order in which increments arrive, except that a
new column is required only for the keys that an increment affects. Each increment has a unique id.
After a failure, retry the same rows with the same id before applying any others: changes are
journaled before they are applied, so the retry completes them exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers, unique_column_name
from tierline.lakehouse import Lakehouse
from tierline.operators.skew import HotKeys, fits_broadcast
from tierline.operators.split import (
    CLEAN,
    DUPLICATES,
    QUARANTINE,
    SplitResult,
    SplitRules,
    label_column_names,
    split,
)
from tierline.operators.unions import union_with_label, union_all
from tierline.plans.audit import audited
from tierline.plans.silver import (
    CHANGES,
    current_run,
    latest_rows_table,
    set_aside,
    silver_table,
)
from tierline.schemas import SILVER
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import KeyedTable, get_or_journal_changes
from tierline.staging import compute_aggregates


@dataclass(frozen=True)
class CleanChanges:
    """The ``rows`` that an increment inserted into or deleted from a clean table."""

    table: KeyedTable
    rows: DataFrame
    has_entered: Column
    row_count: int
    entered_count: int

    def signed(self, *columns: str) -> DataFrame:
        """Select the given columns plus ``change``: 1 for an insert, -1 for a delete."""
        return self.rows.select(
            *columns, F.when(self.has_entered, 1).otherwise(-1).alias("change")
        )


def merge_increment(
    lake: Lakehouse,
    table_name: str,
    increment: DataFrame,
    increment_id: str,
    keys: Sequence[str] = ("id",),
    required: Sequence[str] | Mapping[str, str] | None = None,
    keep_duplicates: bool = False,
) -> CleanChanges:
    """Merge bronze rows into ``<table>_clean`` and the last run's part of ``<table>_quarantine``.

    Together, the two tables hold the latest row for each key. Quarantined rows prevent an older,
    late-arriving valid row from restoring its key to the clean table. Only stored rows matching
    the increment's keys are re-ranked, and only key ranges with changes are rewritten.

    With ``keep_duplicates``, every superseded row is appended to ``<table>_duplicates``. The audit
    record counts the rows inserted into the clean table.
    """
    with audited(lake, SILVER, table_name) as run:
        merge = _SilverMerge(lake, table_name, increment, SplitRules(keys, required))
        changes = merge.apply(increment_id, keep_duplicates)
        run.record_count = changes.entered_count
    return changes


class _SilverMerge:
    """Merge an increment as moves: rows with an origin table (null if new) and a destination."""

    def __init__(
        self, lake: Lakehouse, table_name: str, increment: DataFrame, rules: SplitRules
    ):
        rules.check(increment.columns)
        self._spark = lake.spark
        self._table = partial(silver_table, lake, table_name)
        self._increment = increment
        self._rules = rules
        self._origin = unique_column_name("origin", increment.columns)
        self._destination, self._reason = label_column_names(increment.columns)
        table_args = increment.schema, rules.keys, current_run(lake, table_name)
        self._current = {
            name: latest_rows_table(lake, table_name, name, *table_args)
            for name in (CLEAN, QUARANTINE)
        }

    def apply(self, increment_id: str, keep_duplicates: bool) -> CleanChanges:
        is_clean_insert = F.col(self._destination) == CLEAN
        extents = {
            name: table.extent(self._touches(name))
            for name, table in self._current.items()
        }
        moves, stats = get_or_journal_changes(
            self._table(CHANGES),
            increment_id,
            partial(self._find_moves, keep_duplicates),
            entered=F.count_if(is_clean_insert),
            **extents,
        )
        inserts = SplitResult(moves.drop(self._origin), self._destination, self._reason)
        moves_by_table = {
            name: moves.filter(self._touches(name)) for name in self._current
        }

        def update_table(name: str) -> None:
            table = self._current[name]
            table.replace(
                table.keys_of(moves_by_table[name], stats[name]), inserts.part(name)
            )

        def write_duplicates() -> None:
            if keep_duplicates:
                set_aside(
                    self._table(DUPLICATES), inserts.part(DUPLICATES), increment_id
                )

        update_tasks = (partial(update_table, name) for name in self._current)
        run_concurrently(self._spark, *update_tasks, write_duplicates)
        return CleanChanges(
            table=self._current[CLEAN],
            rows=moves_by_table[CLEAN],
            has_entered=is_clean_insert,
            row_count=stats[CLEAN].row_count,
            entered_count=stats["entered"],
        )

    def _touches(self, name: str) -> Column:
        return F.expr(f"'{name}' IN ({self._origin}, {self._destination})")

    def _find_moves(self, keep_duplicates: bool) -> DataFrame:
        key_columns = quote_identifiers(self._rules.keys)
        incoming_keys = self._increment.select(*key_columns)
        extents = compute_aggregates(
            incoming_keys,
            **{name: table.extent() for name, table in self._current.items()},
        )
        affected_keys = self._current[CLEAN].keys_of(incoming_keys, extents[CLEAN])
        fits_one_task = fits_broadcast(self._spark, affected_keys.row_count)
        hot_keys = (
            HotKeys.none(key_columns)
            if fits_one_task
            else HotKeys.find(incoming_keys, key_columns)
        )
        stored = {
            name: table.read(extents[name].ranges)
            for name, table in self._current.items()
        }
        existing_rows = affected_keys.pick(
            union_with_label(self._origin, stored).drop(self._reason)
        )
        candidate_rows = union_all([existing_rows, self._increment])
        # The origin is the final tiebreaker, so a stored row isn't replaced by an exact duplicate.
        ranked = split(
            candidate_rows, self._rules, carried=[self._origin], hot=hot_keys
        ).rows
        noop_destination = (
            self._origin
            if keep_duplicates
            else f"coalesce({self._origin}, '{DUPLICATES}')"
        )
        return ranked.filter(f"NOT {self._destination} <=> {noop_destination}")
