"""Type checks and strict casts for JSON values stored in Spark VARIANT columns."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

# Maps each JSON type to the type name prefixes that schema_of_variant returns for it.
_TYPE_NAMES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "decimal": ["DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}
_TYPE_PREFIX_LENGTH = 2


def _has_json_type(value: Column, *json_types: str) -> Column:
    prefixes = [
        name[:_TYPE_PREFIX_LENGTH] for t in json_types for name in _TYPE_NAMES[t]
    ]
    return F.substring(F.schema_of_variant(value), 1, _TYPE_PREFIX_LENGTH).isin(
        prefixes
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type of a VARIANT value.

    One of 'null', 'boolean', 'integer' (64-bit), 'decimal', 'string', 'array' or 'object'.
    """
    map_entries = (
        f"'{name[:_TYPE_PREFIX_LENGTH]}', '{json_type}'"
        for json_type, names in _TYPE_NAMES.items()
        for name in names
    )
    prefix = F.substring(F.schema_of_variant(value), 1, _TYPE_PREFIX_LENGTH)
    return F.coalesce(F.expr(f"map({', '.join(map_entries)})")[prefix], F.lit("null"))


def fits(value: Column, data_type: DataType) -> Column:
    """Check recursively that a value matches ``data_type``.

    Nulls and missing fields are allowed, and extra fields are ignored.
    """
    if isinstance(data_type, StructType):
        members = value.try_cast("map<string, variant>")
        field_checks = (fits(members[f.name], f.dataType) for f in data_type)
        is_valid = reduce(and_, field_checks, members.isNotNull())
    elif isinstance(data_type, ArrayType):
        items = value.try_cast("array<variant>")
        all_items_valid = F.forall(
            items, lambda item: fits(item, data_type.elementType)
        )
        is_valid = items.isNotNull() & all_items_valid
    else:
        is_valid = _has_json_type(value, *_compatible_json_types(data_type))
    return F.isnull(value) | F.is_variant_null(value) | is_valid


def strict_cast_or_null(value: Column, data_type: DataType) -> Column:
    """Cast a value to ``data_type``, setting any part with an incompatible JSON type to null.

    A plain cast would coerce the number 7 to a string and the string "7" to a number.
    """
    if isinstance(data_type, StructType):
        members = value.try_cast("map<string, variant>")
        fields = (
            strict_cast_or_null(members[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(members.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        items = value.try_cast("array<variant>")
        return F.transform(
            items, lambda item: strict_cast_or_null(item, data_type.elementType)
        )
    is_valid = _has_json_type(value, *_compatible_json_types(data_type))
    return F.when(is_valid, value.try_cast(data_type.simpleString()))


def _compatible_json_types(data_type: DataType) -> list[str]:
    match data_type:
        case BooleanType():
            return ["boolean"]
        case IntegralType():
            return ["integer"]
        case FractionalType():
            return ["integer", "decimal"]
        case MapType():
            return ["object"]
        case _:
            return ["string"]
