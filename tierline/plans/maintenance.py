"""Bronze table maintenance. Each job rewrites only the affected date partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import accumulate
from math import ceil, inf

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.names import quote_identifiers
from tierline.lakehouse import Lakehouse
from tierline.operators.dedup import latest_per_key
from tierline.operators.unions import union_all
from tierline.plans.audit import audited
from tierline.schemas import BRONZE, INGESTION_COLUMNS, INGESTION_DATE, INGESTION_TIME
from tierline.sources.responses import ParsedResponses, filter_by_table
from tierline.sources.tables import Table, rebalance_by_partition
from tierline.staging import cached

TARGET_FILE_BYTES = 128 << 20


def reload_days(
    lake: Lakehouse,
    responses: DataFrame,
    table_name: str,
    schema: StructType,
    start_date: date,
    end_date: date,
) -> int:
    """Reload an inclusive date range from its responses. Dates with no records end up empty."""
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    in_date_range = F.col("fetched_at").between(
        datetime.combine(start_date, time.min, UTC),
        datetime.combine(end_date, time.max, UTC),
    )
    fetched = filter_by_table(responses, table_name).filter(in_date_range)
    with audited(lake, BRONZE, table_name) as run:
        records = rebalance_by_partition(
            ParsedResponses(fetched, schema).records(), INGESTION_DATE
        )
        run.record_count = lake.bronze(table_name).replace_partitions(
            records, INGESTION_DATE, days
        )
    return run.record_count


def purge_superseded(
    lake: Lakehouse, table_name: str, cutoff: date, keys: Sequence[str] = ("id",)
) -> int:
    """Delete superseded rows dated before the cutoff, and return the number deleted.

    The latest row for each key is retained, so silver's clean and quarantined rows are unaffected.
    """
    table = lake.bronze(table_name)
    with audited(lake, BRONZE, f"{table_name}_purge") as run:
        history = table.read()
        partition_stats = _get_partition_stats(history)
        stored_counts = {
            stats.date: stats.rows for stats in partition_stats if stats.date < cutoff
        }
        latest = latest_per_key(
            _get_dedup_candidates(history, partition_stats, cutoff, keys), keys
        )
        with cached(latest.filter(F.col(INGESTION_DATE) < cutoff)) as retained:
            retained_counts = {
                stats.date: stats.rows for stats in _get_partition_stats(retained)
            }
            affected_dates = [
                day
                for day, count in stored_counts.items()
                if count > retained_counts.get(day, 0)
            ]
            table.replace_partitions(
                rebalance_by_partition(retained, INGESTION_DATE),
                INGESTION_DATE,
                affected_dates,
            )
        run.record_count = sum(stored_counts.values()) - sum(retained_counts.values())
    return run.record_count


def _get_partition_stats(history: DataFrame) -> list[Row]:
    """Collect each partition's ``date``, ``rows`` and ``first`` and ``last`` ingestion times."""
    ingestion_micros = F.unix_micros(INGESTION_TIME)
    stats = history.groupBy(INGESTION_DATE).agg(
        F.count("*"), F.min(ingestion_micros), F.max(ingestion_micros)
    )
    return stats.toDF("date", "rows", "first", "last").collect()


def _get_dedup_candidates(
    history: DataFrame,
    partition_stats: Sequence[Row],
    cutoff: date,
    keys: Sequence[str],
) -> DataFrame:
    """Return the history, pruning payload columns from partitions newer than all pre-cutoff rows.

    Rows in those partitions supersede pre-cutoff rows regardless of content, so only their keys and
    ingestion columns are read and shuffled.
    """
    max_pre_cutoff_time = max(
        (stats.last for stats in partition_stats if stats.date < cutoff), default=-inf
    )
    last_overlap_date = max(
        (stats.date for stats in partition_stats if stats.first <= max_pre_cutoff_time),
        default=cutoff,
    )
    is_newer = F.col(INGESTION_DATE) > last_overlap_date
    newer_keys = history.filter(is_newer).select(
        *quote_identifiers({*keys, *INGESTION_COLUMNS})
    )
    return union_all([history.filter(~is_newer), newer_keys])


def compact(
    lake: Lakehouse,
    table_name: str,
    cutoff: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[date]:
    """Compact pre-cutoff partitions whose files are far from the target size; return their dates.

    The data is unchanged, and a partition keeps its old files until all new ones are written.
    Merging reduces the total size, so a partition that is still fragmented gets another pass.
    """
    table, rewritten = lake.bronze(table_name), {}
    with audited(lake, BRONZE, f"{table_name}_compaction") as run:
        while pending := {
            day: file_count
            for day, file_count in _get_target_file_counts(
                table, cutoff, target_bytes
            ).items()
            if file_count < rewritten.get(day, inf)
        }:
            table.replace_partitions(
                _repartition_for_compaction(table.read(), pending),
                INGESTION_DATE,
                pending,
            )
            rewritten |= pending
        run.record_count = len(rewritten)
    return set(rewritten)


def describe_files(history: DataFrame) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per date partition without reading data columns."""
    metadata_columns = (
        F.col(f"_metadata.{name}") for name in ("file_path", "file_size")
    )
    file_stats = history.groupBy(INGESTION_DATE, *metadata_columns).count()
    stats = file_stats.groupBy(INGESTION_DATE).agg(
        F.count("*"), F.sum("file_size"), F.sum("count")
    )
    return stats.toDF(INGESTION_DATE, "files", "bytes", "rows")


def _get_target_file_counts(
    table: Table, cutoff: date, target_bytes: int
) -> dict[date, int]:
    """Return target file counts for dates whose average file size is outside 0.5-2x the target."""
    stats = describe_files(
        table.read().filter(F.col(INGESTION_DATE) < cutoff)
    ).collect()
    return {
        day: target_count
        for day, file_count, total_bytes, row_count in stats
        if (target_count := min(ceil(total_bytes / target_bytes), row_count))
        != file_count
        and not target_bytes / 2 <= total_bytes / file_count <= 2 * target_bytes
    }


def _repartition_for_compaction(
    history: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Repartition the rows of the given dates into one task per output file."""
    offsets = accumulate(file_counts.values(), initial=0)
    map_entries = (
        f"DATE'{day}', array({offset}, {n})"
        for (day, n), offset in zip(file_counts.items(), offsets)
    )
    task_range = F.expr(f"map({', '.join(map_entries)})")[F.col(INGESTION_DATE)]
    task_id = task_range[0] + F.pmod(
        F.hash("_metadata.file_path") + F.col("_metadata.row_index"), task_range[1]
    )
    selected = history.filter(F.col(INGESTION_DATE).isin(*file_counts))
    with_task_id = selected.select(
        F.struct("*").alias("row"), task_id.cast("int").alias("task")
    )
    return with_task_id.repartitionById(sum(file_counts.values()), "task").select(
        "row.*"
    )
