"""Additive schema evolution: merge new fields, including nested ones, into a table's schema."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


class SchemaConflictError(ValueError):
    """A write is incompatible with the schema or partitioning of the existing table."""


def merge_schemas(
    existing: DataType, incoming: DataType, table_name: str, path: str = ""
) -> DataType:
    """Merge ``incoming`` into ``existing`` recursively, appending new fields to each struct."""
    match existing, incoming:
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in existing}
            for field in incoming:
                existing_field = fields.setdefault(field.name.lower(), field)
                merged_type = merge_schemas(
                    existing_field.dataType,
                    field.dataType,
                    table_name,
                    f"{path}.{field.name}",
                )
                fields[field.name.lower()] = StructField(
                    existing_field.name, merged_type
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_schemas(
                    existing.elementType, incoming.elementType, table_name, path
                )
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            value_type = merge_schemas(
                existing.valueType, incoming.valueType, table_name, path
            )
            return MapType(existing.keyType, value_type)
        case _ if existing.simpleString() == incoming.simpleString():
            return existing
    raise SchemaConflictError(
        f"Refusing to change the type of column {path[1:]!r} of {table_name} "
        f"from {existing.simpleString()} to {incoming.simpleString()}"
    )
