"""Silver layer: deduplicate and validate rows, storing rejected rows separately with a reason."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierline.functions.names import (
    quote_identifiers,
    to_safe_table_name,
    unique_column_name,
)
from tierline.lakehouse import Lakehouse
from tierline.operators.split import (
    CLEAN,
    DESTINATIONS,
    DUPLICATES,
    QUARANTINE,
    SplitRules,
    label_column_names,
    require_columns,
    split,
)
from tierline.operators.unions import union_with_label
from tierline.plans.audit import audited
from tierline.schemas import INGESTION_DATE, RUN_ID, SILVER
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import (
    KeyedTable,
    range_partition_value,
    invalidate_journal,
)
from tierline.sources.tables import Table
from tierline.staging import cached, iter_row_chunks

CHANGES = "changes"

# The property tracking which run's quarantine partition corresponds to the clean table,
# and the default run id used before any batch run.
_CURRENT_RUN_PROPERTY = "tierline.currentRun"
_INCREMENTAL_ONLY_RUN_ID = "increments"

# Rules that require only the identifying columns, each mapped to its quarantine reason.
POST_KEY_RULES = SplitRules(
    required={"id": "Missing ID", "userid": "Missing userId"}, keep_duplicates=False
)
COMMENT_KEY_RULES = SplitRules(
    required={"id": "Missing ID", "postid": "Missing postId", "email": "Missing email"},
    keep_duplicates=False,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitCounts:
    """The number of rows written to each table by one run."""

    clean: int
    quarantine: int
    duplicates: int


def silver_table(lake: Lakehouse, table_name: str, destination: str) -> Table:
    return lake.silver(f"{table_name}_{destination}")


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def set_aside(table: Table, rows: DataFrame, run_id: str) -> int:
    """Write rows to the run's partition, replacing any output from an earlier attempt."""
    return table.replace_partition(
        rows, unique_column_name(RUN_ID, rows.columns), run_id
    )


def current_run(lake: Lakehouse, table_name: str) -> str:
    """Return the last completed run's id. Incremental merges update its quarantine partition."""
    table = silver_table(lake, table_name, QUARANTINE)
    return (
        table.exists()
        and table.get_property(_CURRENT_RUN_PROPERTY)
        or _INCREMENTAL_ONLY_RUN_ID
    )


def latest_rows_table(
    lake: Lakehouse,
    table_name: str,
    destination: str,
    schema: StructType,
    keys: Sequence[str],
    run_id: str,
) -> KeyedTable:
    """Return the clean table or a run's quarantine, in the layout shared with incremental runs."""
    table = silver_table(lake, table_name, destination)
    if destination == CLEAN:
        return KeyedTable(table, schema, keys)
    quarantine_schema = StructType(
        [*schema, StructField(label_column_names(schema.names)[1], StringType())]
    )
    return KeyedTable(
        table,
        quarantine_schema,
        keys,
        {unique_column_name(RUN_ID, quarantine_schema.names): run_id},
    )


def refine(
    lake: Lakehouse,
    table_name: str,
    key_column: str | Sequence[str] | None = None,
    rules: SplitRules = SplitRules(),
    *,
    columns: Sequence[str] | None = None,
    as_of: date | None = None,
    target: str | None = None,
    run_id: str | None = None,
    deleted: DataFrame | None = None,
) -> SplitCounts:
    """Split a bronze table into ``<table>_clean``, ``_quarantine`` and ``_duplicates``.

    The clean table is overwritten. The other two accumulate one partition per ``run_id``;
    rerunning the same id replaces that partition, so retries are idempotent. The history is ranked
    once for all three tables, in a shuffle that also partitions the clean rows by key range.
    If the write to the clean table fails, its existing rows are preserved.

    key_column: the column or columns that identify a record; defaults to ``rules.keys``, or id.
    columns: keep only these columns.
    as_of: the last ingestion date to read, inclusive.
    target: the base name for the silver tables; defaults to ``table_name``.
    deleted: keys to exclude from the clean table.
    """
    if key_column is not None:
        rules = replace(
            rules, keys=[key_column] if isinstance(key_column, str) else key_column
        )
    run_id, target = run_id or new_run_id(), target or table_name

    def write_destination(destination: str) -> int:
        rows = split_result.part(destination)
        if destination == DUPLICATES:
            duplicates_table = silver_table(lake, target, DUPLICATES)
            return (
                set_aside(duplicates_table, rows, run_id)
                if rules.keep_duplicates
                else 0
            )
        if destination == CLEAN and deleted is not None:
            rows = rows.join(deleted, list(rules.keys), "anti")
        table = latest_rows_table(
            lake, target, destination, history.schema, rules.keys, run_id
        )
        is_prepartitioned = (
            destination == CLEAN and rules.keep_duplicates and deleted is None
        )
        return table.overwrite(rows, laid_out=is_prepartitioned)

    with audited(lake, SILVER, table_name) as run:
        history = _read_history(lake.bronze(table_name), columns, as_of)
        rules.check(history.columns)
        partition_expr = range_partition_value(
            [history.schema[key] for key in rules.keys]
        )
        split_result = split(history, rules, laid_out_by=partition_expr)
        invalidate_journal(silver_table(lake, target, CHANGES))
        with cached(split_result.rows):
            writes = (
                partial(write_destination, destination) for destination in DESTINATIONS
            )
            counts = SplitCounts(*run_concurrently(lake.spark, *writes))
        silver_table(lake, target, QUARANTINE).set_property(
            _CURRENT_RUN_PROPERTY, run_id
        )
        run.record_count = counts.clean
    return counts


def _read_history(
    table: Table, columns: Sequence[str] | None, as_of: date | None
) -> DataFrame:
    if not table.exists():
        raise LookupError(f"The bronze table {table} does not exist")
    history = table.read()
    if as_of:
        history = history.filter(F.col(INGESTION_DATE) <= as_of)
    if columns:
        require_columns(history.columns, columns)
        history = history.select(*quote_identifiers(columns))
    return history


def read_split(lake: Lakehouse, table_name: str) -> DataFrame:
    """Union the existing silver tables of one source, adding a ``destination`` column."""
    tables = {name: silver_table(lake, table_name, name) for name in DESTINATIONS}
    stored = {name: table.read() for name, table in tables.items() if table.exists()}
    destination_column, _ = label_column_names(stored[CLEAN].columns)
    return union_with_label(destination_column, stored)


def read_latest(lake: Lakehouse, table_name: str) -> DataFrame:
    """Read the latest stored row for each key, with its ``destination``: clean or quarantine."""
    clean, quarantine = (
        silver_table(lake, table_name, name).read() for name in (CLEAN, QUARANTINE)
    )
    run_column = unique_column_name(RUN_ID, clean.columns)
    current_quarantine = quarantine.filter(
        F.col(run_column) == current_run(lake, table_name)
    ).drop(run_column)
    return union_with_label(
        label_column_names(clean.columns)[0],
        {CLEAN: clean, QUARANTINE: current_quarantine},
    )


@dataclass(frozen=True)
class SilverJob:
    """A silver job defined by one row of a job config table."""

    job_id: int
    table_name: str
    rules: SplitRules

    @property
    def target(self) -> str:
        """The base name of this job's silver tables, unique because jobs may share a source."""
        return to_safe_table_name(f"{self.table_name}_job_{self.job_id}")


def run_configured_jobs(
    lake: Lakehouse, configs: DataFrame
) -> dict[SilverJob, SplitCounts | None]:
    """Run all enabled jobs in a config table concurrently. Failed jobs map to None.

    ``configs`` has ``job_id, table_name, key_column, required_columns, enabled``. A job that names
    a missing table or column is audited as FAILED, writes nothing and doesn't stop the others.
    """
    enabled_configs = configs.filter("enabled").selectExpr(
        "job_id", "table_name", "coalesce(key_column, 'id')", "required_columns"
    )

    def run_job(job: SilverJob) -> SplitCounts | None:
        try:
            return refine(
                lake,
                to_safe_table_name(job.table_name),
                rules=job.rules,
                target=job.target,
            )
        except Exception as error:
            logger.warning("Silver job %s failed: %s", job.job_id, error)
            return None

    results = {}
    for chunk in iter_row_chunks(enabled_configs):
        jobs = [
            SilverJob(
                job_id,
                name,
                SplitRules((key,), None if required is None else tuple(required)),
            )
            for job_id, name, key, required in chunk
        ]
        results |= zip(
            jobs, run_concurrently(lake.spark, *(partial(run_job, job) for job in jobs))
        )
    return results
