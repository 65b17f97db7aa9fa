"""Strict JSON parsing in the JVM. Nearly all inputs are parsed only once."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tierline.functions.names import unique_column_name
from tierline.functions.variants import strict_cast_or_null
from tierline.schemas import is_lenient, json_name

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The sentinel is random so that input cannot forge it and close the envelope early.
_SENTINEL = secrets.token_hex(6)

_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_ESCAPED_NUMBER_PATTERN = rf'"?<{_SENTINEL}:([^>]*)>"?'
# Possible first characters of a JSON number or of a value that can contain one.
_JSON_START_CHARS = list('0123456789-[{"')


def with_json(
    df: DataFrame,
    name: str,
    text: Column,
    data_type: DataType,
    output_type: DataType | None = None,
) -> DataFrame:
    """Parse ``text`` into column ``name``, or null if it is not one JSON value of ``data_type``.

    By default, ``from_json`` ignores trailing content and accepts a single object as an array. To
    reject both, the input is wrapped in an envelope that is validated after parsing.

    ``output_type`` is ``data_type`` with renamed fields, to support names that differ only in case.
    """
    if "variant" in data_type.simpleString():
        # Keep the last value for duplicate JSON keys, consistent with declared fields.
        df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def build_envelope_schema(content_type: DataType) -> StructType:
        map_type = MapType(StringType(), ArrayType(content_type))
        return StructType().add("envelope", map_type).add("malformed", StringType())

    wrapped = F.concat(
        F.lit('{"envelope":{"content":['), text, F.lit(f'],"{_SENTINEL}":[]' + "}}")
    )
    parsed = F.from_json(
        wrapped, build_envelope_schema(data_type), _STRICT_JSON_OPTIONS
    )
    if output_type is not None:
        parsed = parsed.cast(build_envelope_schema(output_type))
    # explode acts as an optimizer barrier, so the parse is not repeated in each downstream filter.
    parsed_df = df.withColumn(name, F.explode(F.array(parsed)))
    content_if_valid = f"""
        CASE WHEN {name}.malformed IS NULL
              AND map_keys({name}.envelope) = array('content', '{_SENTINEL}')
              AND size({name}.envelope['content']) = 1
             THEN get({name}.envelope['content'], 0) END"""
    return parsed_df.withColumn(name, F.expr(content_if_valid))


def with_exact_json(
    df: DataFrame, name: str, text: Column, data_type: DataType, output_type: DataType
) -> DataFrame:
    """Parse like ``with_json``, but preserve numeric literals verbatim in string fields.

    Spark converts these numbers through a double, which can change their digits. The few inputs
    that may be affected are parsed again with every number escaped as a string.
    """
    parsed_df = with_json(df, name, text, data_type, output_type)
    if not _contains_string_type(output_type):
        return parsed_df
    escaped_column = unique_column_name("spelled", parsed_df.columns)
    escaped_text = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}:$2>"')
    text_to_reparse = F.when(
        _may_contain_number(F.col(name), output_type), escaped_text
    )
    string_types = (
        _transform_data_type(dtype, lambda _: StringType())
        for dtype in (data_type, output_type)
    )
    restored = _restore_number_literals(F.col(name), F.col(escaped_column), output_type)
    result = F.when(F.isnull(escaped_column), F.col(name)).otherwise(restored)
    return (
        with_json(parsed_df, escaped_column, text_to_reparse, *string_types)
        .withColumn(name, result)
        .drop(escaped_column)
    )


def _contains_string_type(data_type: DataType) -> bool:
    return "string" in data_type.simpleString()


def _may_contain_number(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return F.substring(value, 1, 1).isin(_JSON_START_CHARS)
        case ArrayType():
            return F.exists(
                value, lambda item: _may_contain_number(item, data_type.elementType)
            )
        case MapType():
            return _may_contain_number(
                F.map_values(value), ArrayType(data_type.valueType)
            )
        case StructType():
            string_fields = (
                field for field in data_type if _contains_string_type(field.dataType)
            )
            conditions = (
                _may_contain_number(value[field.name], field.dataType)
                for field in string_fields
            )
            return reduce(or_, conditions, F.lit(False))
    return F.lit(False)


def _restore_number_literals(
    value: Column, escaped: Column, data_type: DataType
) -> Column:
    """Replace the strings in ``value`` with those from ``escaped``, unescaping numeric literals."""
    match data_type:
        case StringType():
            return F.regexp_replace(escaped, _ESCAPED_NUMBER_PATTERN, "$1")
        case ArrayType(elementType=element_type) if _contains_string_type(element_type):
            return F.zip_with(
                value,
                escaped,
                lambda item, escaped_item: _restore_number_literals(
                    item, escaped_item, element_type
                ),
            )
        case MapType(valueType=StringType()):
            return F.transform_values(
                escaped,
                lambda _, item: _restore_number_literals(item, item, StringType()),
            )
        case StructType() if _contains_string_type(data_type):
            restored_fields = (
                _restore_number_literals(
                    value[field.name], escaped[field.name], field.dataType
                ).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*restored_fields))
    return value


def _transform_data_type(
    data_type: DataType,
    transform_leaf: Callable[[DataType], DataType] = lambda dtype: dtype,
    name: Callable[[StructField], str] = lambda field: field.name,
) -> DataType:
    """Recursively transform leaf types and field names, preserving the nested structure."""
    match data_type:
        case ArrayType():
            return ArrayType(
                _transform_data_type(data_type.elementType, transform_leaf, name)
            )
        case MapType():
            return MapType(
                data_type.keyType,
                _transform_data_type(data_type.valueType, transform_leaf, name),
            )
        case StructType():
            field_specs = (
                (
                    name(field),
                    _transform_data_type(field.dataType, transform_leaf, name),
                )
                for field in data_type
            )
            return StructType([StructField(*spec) for spec in field_specs])
    return transform_leaf(data_type)


class RecordFormat:
    """Mapping from JSON object fields to the columns of ``schema``.

    ``id_fields`` are JSON fields that must be 64-bit integers even if the schema omits them.
    """

    def __init__(self, schema: StructType, id_fields: Sequence[str] = ()):
        self._schema = schema.toNullable()
        field_types = {
            json_name(field): VariantType() if is_lenient(field) else field.dataType
            for field in self._schema
        }
        field_types |= {
            name: LongType() for name in id_fields if name not in field_types
        }
        self._member = {
            name: f"field_{index}" for index, name in enumerate(field_types)
        }
        self.as_written = StructType(
            [
                StructField(name, _transform_data_type(dtype, name=json_name))
                for name, dtype in field_types.items()
            ]
        )
        self.as_parsed = StructType(
            [
                StructField(self._member[name], dtype)
                for name, dtype in field_types.items()
            ]
        )

    def columns(self, record_column: str) -> list[Column]:
        """Extract the schema's columns from ``record_column``, a struct of type ``as_parsed``."""
        columns = []
        for field in self._schema:
            value = F.col(f"{record_column}.{self._member[json_name(field)]}")
            typed_value = (
                strict_cast_or_null(value, field.dataType)
                if is_lenient(field)
                else value
            )
            columns.append(typed_value.alias(field.name))
        return columns
