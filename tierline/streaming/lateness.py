"""Finalized daily row counts, with late-arriving rows stored separately for backfill."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierline.functions.names import quote_identifiers
from tierline.lakehouse import Lakehouse
from tierline.operators.skew import lookup_join
from tierline.plans.silver import set_aside
from tierline.schemas import INGESTION_DATE
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import get_or_journal_changes
from tierline.staging import materialize_and_count, release
from tierline.streaming.sinks import SinkConfig

_DAILY_STATE_SCHEMA = (
    f"{INGESTION_DATE} date, row_count long, is_plausible boolean, is_closed boolean"
)
_FILE_ORDER = (
    "_metadata.file_modification_time",
    "_metadata.file_path",
    "_metadata.row_index",
)


class DailyCounts:
    """Publish each day's final row count once and route late rows to bronze ``<table>_late``.

    A day closes when the first row dated more than ``lateness_days`` after it arrives. A row's
    lateness depends only on the rows that arrived before it, so results are independent of batch
    boundaries. A watermark would advance only between batches and would drop late rows.

    To prevent a bad date from closing every open day, a date can close others only if it is not in
    the future and at least one of the preceding ``max_leap_days`` days has already been seen.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table_name: str,
        lateness_days: int = 2,
        max_leap_days: int = 14,
    ):
        self._spark = lake.spark
        self._lateness = lateness_days
        self._max_leap = max_leap_days
        self._journal = lake.gold(f"{table_name}_daily_changes")
        self._days = lake.gold(f"{table_name}_daily")
        self.final_days = lake.gold(f"{table_name}_daily_final")
        self.late_rows = lake.bronze(f"{table_name}_late")

    def start(
        self, rows: DataFrame, sinks: SinkConfig, arrival: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        ``arrival`` names the column that orders rows within a batch. It is not stored. If omitted,
        rows are ordered by file metadata.
        """
        self._days.accommodate(StructType.fromDDL(_DAILY_STATE_SCHEMA))
        arrivals = rows.select(
            INGESTION_DATE,
            F.struct(*(quote_identifiers([arrival]) if arrival else _FILE_ORDER)).alias(
                "arrival"
            ),
            F.struct(
                *quote_identifiers(name for name in rows.columns if name != arrival)
            ).alias("row"),
        )
        return sinks.for_each_batch(arrivals, self.final_days.name, self._route)

    def open_days(self) -> DataFrame:
        return (
            self._days.read()
            .filter("NOT is_closed")
            .select(INGESTION_DATE, "row_count")
        )

    def summary(self) -> DataFrame:
        """Return each day's on-time and late row counts, and whether the day is finalized."""
        final_df = self.final_days.read().selectExpr(
            INGESTION_DATE, "row_count", "0 AS late", "true AS closed"
        )
        open_df = self.open_days().selectExpr(INGESTION_DATE, "row_count", "0", "false")
        late_df = self.late_rows.read().selectExpr(INGESTION_DATE, "0", "1", "true")
        return (
            final_df.union(open_df)
            .union(late_df)
            .groupBy(INGESTION_DATE)
            .agg(
                F.sum("row_count").alias("counted_rows"),
                F.sum("late").alias("late_rows"),
                F.every("closed").alias("is_final"),
            )
        )

    def _route(self, batch: DataFrame, increment_id: str) -> None:
        calendar_df, day_count = materialize_and_count(self._calendar(batch))

        def join_daily_state(state_df: DataFrame) -> DataFrame:
            return lookup_join(
                batch,
                state_df,
                [INGESTION_DATE],
                scatter_by=["arrival"],
                lookup_rows=day_count,
            )

        def compute_daily_counts() -> DataFrame:
            on_time_counts = (
                join_daily_state(calendar_df)
                .filter(~_is_late())
                .groupBy(INGESTION_DATE)
                .count()
            )
            state_df = calendar_df.join(on_time_counts, INGESTION_DATE, "left").fillna(
                0, ["row_count", "count"]
            )
            return state_df.withColumn("row_count", F.expr("row_count + count")).drop(
                "count"
            )

        state_df, _ = get_or_journal_changes(
            self._journal, increment_id, compute_daily_counts, days=F.count("*")
        )
        late_df = join_daily_state(state_df).filter(_is_late()).select("row.*")
        newly_closed_df = state_df.filter("is_closed AND NOT was_closed").select(
            INGESTION_DATE, "row_count"
        )
        run_concurrently(
            self._spark,
            partial(set_aside, self.late_rows, late_df, increment_id),
            partial(set_aside, self.final_days, newly_closed_df, increment_id),
            partial(self._days.overwrite, state_df.drop("was_closed", "closes_at")),
        )
        release(calendar_df)

    def _calendar(self, batch: DataFrame) -> DataFrame:
        """Return the state of every day seen so far.

        ``closes_at`` is the arrival in this batch that closes the day, if any. The unpartitioned
        windows process only one row per day.
        """
        first_arrivals = batch.groupBy(INGESTION_DATE).agg(
            F.min("arrival").alias("arrival")
        )
        state_df = self._days.read().join(first_arrivals, INGESTION_DATE, "full")
        epoch_day = F.unix_date(INGESTION_DATE)
        is_new = F.isnull("is_plausible")
        first_seen = F.struct(
            is_new.alias("is_new"), F.when(is_new, F.col("arrival")).alias("at")
        )

        lookback_window = Window.orderBy(epoch_day).rangeBetween(-self._max_leap, -1)
        follows_seen_day = F.min(first_seen).over(lookback_window) < first_seen
        is_not_future = F.col(INGESTION_DATE) <= F.current_date() + 1
        is_plausible = F.coalesce(
            "is_plausible", follows_seen_day & is_not_future, F.lit(False)
        )
        state_df = state_df.withColumns(
            {"first_seen": first_seen, "is_plausible": is_plausible}
        )

        closing_window = Window.orderBy(epoch_day.desc())
        closing_window = closing_window.rangeBetween(
            Window.unboundedPreceding, -self._lateness - 1
        )
        closing_arrival = F.min(
            F.when(F.col("is_plausible"), F.col("first_seen"))
        ).over(closing_window)
        return state_df.withColumn("closer", closing_arrival).selectExpr(
            INGESTION_DATE,
            "row_count",
            "is_plausible",
            "closer IS NOT NULL AS is_closed",
            "closer.is_new IS FALSE AS was_closed",
            "closer.at AS closes_at",
        )


def _is_late() -> Column:
    return F.expr("was_closed OR is_closed AND arrival > closes_at")
