"""The central audit table, with one row per run of a layer on a table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tierline.lakehouse import Lakehouse
from tierline.schemas import AUDIT_SCHEMA, FAILED, SUCCESS


@dataclass
class AuditRun:
    """Metrics that a running job reports for its audit row."""

    record_count: int | None = None


def create_audit_table(lake: Lakehouse) -> None:
    """Create the audit table if it does not exist. An existing table is left unchanged."""
    if not lake.audit.exists():
        lake.audit.create(AUDIT_SCHEMA)


def append_audit_rows(
    lake: Lakehouse, rows: DataFrame, load_id: str | None = None
) -> int:
    """Append rows that have the eight audit columns. Safe for concurrent writers."""
    create_audit_table(lake)
    return lake.audit.insert(rows.select(*AUDIT_SCHEMA.names), load_id)


def log_run(
    lake: Lakehouse,
    layer: str,
    table_name: str,
    status: str,
    start_time: datetime,
    end_time: datetime,
    record_count: int | None = None,
    error_message: str = "",
) -> None:
    """Append one audit row with a newly generated id."""
    audit_id = f"{lake.audit_prefix}{uuid.uuid4()}"
    row = (
        audit_id,
        layer,
        table_name,
        status,
        record_count,
        start_time,
        end_time,
        error_message,
    )
    columns = ", ".join(f":{name} AS {name}" for name in AUDIT_SCHEMA.names)
    append_audit_rows(
        lake, lake.spark.sql(f"SELECT {columns}", dict(zip(AUDIT_SCHEMA.names, row)))
    )


@contextmanager
def audited(lake: Lakehouse, layer: str, table_name: str) -> Iterator[AuditRun]:
    """Log the enclosed block as SUCCESS with its record count, or as FAILED with its error.

    The error is re-raised even if it can't be logged. A successful run is never logged as FAILED
    because of an error writing to the audit table itself.
    """
    run = AuditRun()
    start_time = datetime.now(UTC)
    try:
        yield run
    except Exception as error:
        message = str(error) or type(error).__name__
        try:
            log_run(
                lake,
                layer,
                table_name,
                FAILED,
                start_time,
                datetime.now(UTC),
                None,
                message,
            )
        except Exception as audit_error:
            error.add_note(f"This failure could not be audited: {audit_error}")
        raise
    log_run(
        lake,
        layer,
        table_name,
        SUCCESS,
        start_time,
        datetime.now(UTC),
        run.record_count,
    )
