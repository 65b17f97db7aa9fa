"""Column expressions for the audit table. A source is identified by its layer and table name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.times import seconds_between
from tierline.schemas import FAILED, SUCCESS

SOURCE_KEYS = ["layer", "table_name"]
RUN_ORDER = ["start_time", "audit_id"]


def succeeded(status_col: str = "status") -> Column:
    return F.col(status_col) == SUCCESS


def failed() -> Column:
    return F.col("status") == FAILED


def has_valid_duration() -> Column:
    """Return true for non-negative durations. A clock set back can make a duration negative."""
    return F.expr("end_time >= start_time")


def run_seconds() -> Column:
    return seconds_between("start_time", "end_time")
