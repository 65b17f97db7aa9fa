"""Row-level expressions for null checks, hashing and sort keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tierline.functions.names import column, quote_identifier, quote_identifiers

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if no column is null. Empty strings, NaN and structs of nulls are non-null."""
    return (
        reduce(and_, map(F.isnotnull, quote_identifiers(columns)))
        if columns
        else F.lit(True)
    )


def first_null_reason(reasons: Mapping[str, str]) -> Column:
    """Return the error reason for the first null column, or null if no column is null."""
    cases = [
        F.when(F.isnull(quote_identifier(name)), reason)
        for name, reason in reasons.items()
    ]
    return F.coalesce(*cases) if cases else F.lit(None).cast("string")


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of null columns, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(quote_identifier(name)), name) for name in columns)
    )


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash columns with SHA-256 to compare long values cheaply. Null and empty hash differently."""
    return F.unhex(
        F.sha2(
            F.to_json(F.struct(*quote_identifiers(columns)), _FULL_PRECISION_OPTIONS),
            256,
        )
    )


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort and group values of this type."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def sortable(field: StructField) -> Column:
    """Return a sort key: the column itself if orderable, otherwise sorted map entries or JSON."""
    value = column(field.name)
    data_type = field.dataType
    if is_orderable(data_type):
        return value
    if isinstance(data_type, MapType) and is_orderable(data_type.valueType):
        return F.sort_array(F.map_entries(value))
    return F.to_json(value)
