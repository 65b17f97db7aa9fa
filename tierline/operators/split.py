"""Classification of bronze rows as clean, quarantined or duplicate for the silver layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers, unique_column_name
from tierline.functions.rows import first_null_reason, all_not_null
from tierline.operators.dedup import latest_per_key, mark_latest, recency_columns
from tierline.operators.skew import HotKeys
from tierline.schemas import INGESTION_TIME, get_lineage_columns, source_columns

CLEAN = "clean"
QUARANTINE = "quarantine"
DUPLICATES = "duplicates"
DESTINATIONS = (CLEAN, QUARANTINE, DUPLICATES)


class UnknownColumnError(ValueError):
    """Raised when a job references a column that is missing from its table."""


def require_columns(columns: Sequence[str], required: Iterable[str]) -> None:
    for name in required:
        if name not in columns:
            raise UnknownColumnError(f"No column {name!r} among {', '.join(columns)}")


@dataclass(frozen=True)
class SplitRules:
    """Deduplication and validation rules for a table. Column names must match exactly.

    keys: the columns that identify a record.
    required: the columns that must not be null, or a mapping from each to its error reason.
        Defaults to all columns except ingestion metadata. The first null column sets the reason.
    tie_break: the columns compared first when rows have the same ingestion time.
    validate_first: quarantine every invalid row and deduplicate the rest. By default only the
        latest row is validated, so an invalid update removes its key from the clean table.
    quarantine_null_keys: quarantine every row with a null key. By default they count as one key.
    keep_duplicates: if false, drop superseded rows, which avoids shuffling many of them.
    """

    keys: Sequence[str] = ("id",)
    required: Sequence[str] | Mapping[str, str] | None = None
    tie_break: Sequence[str] = ()
    validate_first: bool = False
    quarantine_null_keys: bool = False
    keep_duplicates: bool = True

    def check(self, columns: Sequence[str]) -> None:
        """Raise ``UnknownColumnError`` if a column the rules need is missing from ``columns``."""
        require_columns(columns, [INGESTION_TIME, *self._named])

    def lineage(self, columns: Sequence[str]) -> list[str]:
        """Return the lineage columns that these rules don't reference."""
        return [
            name for name in get_lineage_columns(columns) if name not in self._named
        ]

    @property
    def _named(self) -> list[str]:
        return [*self.keys, *self.tie_break, *(self.required or ())]

    def reasons(self, columns: Sequence[str]) -> dict[str, str]:
        """Return the error reason for each required column of a table with these columns."""
        required = source_columns(columns) if self.required is None else self.required
        names = [*required, *self.keys] if self.quarantine_null_keys else required
        custom_reasons = required if isinstance(required, Mapping) else {}
        return {name: custom_reasons.get(name, f"{name} is NULL") for name in names}

    def screened_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the columns in which a null quarantines a row before deduplication."""
        if self.validate_first:
            return list(self.reasons(columns))
        return list(self.keys) if self.quarantine_null_keys else []


def label_column_names(columns: Sequence[str]) -> tuple[str, str]:
    """Return the non-colliding destination and error reason column names that ``split`` uses."""
    return unique_column_name("destination", columns), unique_column_name(
        "error_reason", columns
    )


@dataclass(frozen=True)
class SplitResult:
    """Rows labelled with a destination and, if quarantined, an error reason."""

    rows: DataFrame
    destination: str
    reason: str

    def part(self, destination: str) -> DataFrame:
        """Return the rows for one destination. Only quarantined rows keep the error reason."""
        df = self.rows.filter(F.col(self.destination) == destination).drop(
            self.destination
        )
        return df if destination == QUARANTINE else df.drop(self.reason)


def split(
    df: DataFrame,
    rules: SplitRules = SplitRules(),
    *,
    carried: Sequence[str] = (),
    hot: HotKeys | None = None,
    laid_out_by: Column | None = None,
) -> SplitResult:
    """Label each row as clean, quarantined or duplicate in one pass.

    ``carried`` names passthrough metadata columns. Like lineage columns, they aren't validated and
    only break ties between otherwise equal rows. Pass ``hot`` if the hot keys are already known.
    If the rules keep duplicates, ``laid_out_by`` is passed on to ``mark_latest``.
    """
    carried = [*rules.lineage(df.columns), *carried]
    columns = [name for name in df.columns if name not in carried]
    rules.check(columns)
    order_by = [*recency_columns(columns, rules.keys, rules.tie_break), *carried]
    validate_col = unique_column_name("is_judged", df.columns)

    precheck_cols = rules.screened_columns(columns)
    passes_precheck = all_not_null(precheck_cols)
    if rules.keep_duplicates:
        marked = mark_latest(
            df.filter(passes_precheck),
            rules.keys,
            validate_col,
            order_by,
            hot,
            laid_out_by,
        )
    else:
        latest = latest_per_key(df.filter(passes_precheck), rules.keys, order_by)
        marked = latest.withColumn(validate_col, F.lit(True))
    if precheck_cols:
        marked = marked.unionByName(
            df.filter(~passes_precheck).withColumn(validate_col, F.lit(True))
        )

    error_reason = first_null_reason(rules.reasons(columns))
    destination = F.when(~F.col(validate_col), DUPLICATES).when(
        error_reason.isNull(), CLEAN
    )
    destination_col, reason_col = label_column_names(df.columns)
    labelled = marked.select(
        *quote_identifiers(df.columns),
        destination.otherwise(QUARANTINE).alias(destination_col),
        F.when(F.col(validate_col), error_reason).alias(reason_col),
    )
    return SplitResult(labelled, destination_col, reason_col)


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have no nulls outside the ingestion metadata columns."""
    return df.filter(all_not_null(source_columns(df.columns)))


def clean_rows(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return each key's latest row if it is valid, matching the clean table under default rules."""
    return valid_rows(latest_per_key(history, keys))
