"""Parsing and validation of fetched API responses.

A response is a row of ``response_id, table_name, url, http_status, fetched_at, payload``. It is
accepted or rejected as a whole: its status must be below 400 and its payload must be a non-empty
JSON array of objects that match the schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, VariantType

from tierline.functions.times import utc_date
from tierline.functions.variants import fits
from tierline.schemas import ID_FIELDS, INGESTION_DATE, INGESTION_TIME, json_name
from tierline.sources.json_text import RecordFormat, with_exact_json, with_json

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_EMPTY_JSON_PATTERN = rf"\A{_WHITESPACE_PATTERN}(null|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN}\z"


def answer() -> Column:
    """Return the response payload, or null if the HTTP status is missing or an error."""
    return F.expr("if(http_status < 400, payload, NULL)")


def ingestion_timestamp_columns(ingestion_time: Column) -> list[Column]:
    """Return the ingestion time and date columns appended to every bronze row."""
    return [
        ingestion_time.alias(INGESTION_TIME),
        utc_date(ingestion_time).alias(INGESTION_DATE),
    ]


def filter_by_table(responses: DataFrame, table_name: str) -> DataFrame:
    return responses.filter(F.col("table_name") == table_name)


def filter_by_urls(
    responses: DataFrame, table_name: str, url_suffixes: Sequence[str]
) -> DataFrame:
    """Filter responses by URL suffix, ignoring the query string, and set their ``table_name``."""
    base_url = F.substring_index("url", "?", 1)
    matches_suffix = F.exists(
        F.lit(list(url_suffixes)), lambda suffix: F.endswith(base_url, suffix)
    )
    return responses.filter(matches_suffix).withColumn("table_name", F.lit(table_name))


class ParsedResponses:
    """Responses parsed against a schema.

    Cache ``rows`` to get both the records and the validation results from a single parse.
    ``id_fields`` are JSON fields that must be 64-bit integers even if the schema omits them.
    """

    def __init__(
        self, responses: DataFrame, schema: StructType, id_fields: Sequence[str] = ()
    ):
        self._format = RecordFormat(schema, id_fields)
        array_types = ArrayType(self._format.as_written), ArrayType(
            self._format.as_parsed
        )
        rejected_payload = F.when(_has_valid_records("records"), None).otherwise(
            answer()
        )
        parsed_df = with_exact_json(responses, "records", answer(), *array_types)
        self.rows = parsed_df.withColumn("rejected", rejected_payload).drop("payload")

    def records(self, lineage: bool = False) -> DataFrame:
        """Explode valid responses into one row per record, using fetch time as ingestion time.

        ``lineage`` adds the response id and the record's 1-based position in the response.
        """
        exploded_df = self.rows.filter(_has_valid_records("records")).select(
            "response_id",
            "fetched_at",
            F.posexplode("records").alias("position", "record"),
        )
        return exploded_df.select(
            *self._format.columns("record"),
            *(["response_id", F.expr("position + 1 AS record_no")] if lineage else []),
            *ingestion_timestamp_columns(F.col("fetched_at")),
        )

    def verdicts(self) -> DataFrame:
        """Return each response's ``record_count`` if it is valid, or its rejection ``cause``.

        Only rejected responses are parsed again, with more permissive types.
        """
        reparsed_df = with_json(
            self.rows, "objects", F.col("rejected"), ArrayType(StructType())
        )
        reparsed_df = with_json(
            reparsed_df, "any_value", F.col("rejected"), StringType()
        )
        is_valid = _has_valid_records("records")
        cause = (
            F.when(is_valid, None)
            .when(F.isnull("http_status"), "no_connection")
            .when(F.col("http_status") >= 400, "http_error")
            .when(F.col("rejected").rlike(_EMPTY_JSON_PATTERN), "empty")
            .when(F.isnull("any_value"), "not_json")
            .when(_has_valid_records("objects"), "bad_id")
            .otherwise("not_records")
        )
        return reparsed_df.select(
            "response_id",
            "table_name",
            "url",
            "fetched_at",
            cause.alias("cause"),
            F.when(is_valid, F.size("records")).cast("bigint").alias("record_count"),
        )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate responses from any endpoint, type-checking only their id fields."""
    return ParsedResponses(responses, StructType(), ID_FIELDS).verdicts()


def parse_variant_records(
    responses: DataFrame, id_fields: Sequence[str] = ()
) -> DataFrame:
    """Return valid responses with ``records``: one map from field name to VARIANT per object."""

    def has_valid_ids(record: Column) -> Column:
        return reduce(and_, (fits(record[name], LongType()) for name in id_fields))

    parsed_df = with_json(responses, "records", answer(), ArrayType(VariantType()))
    cast_to_maps = (
        "transform(records, record -> try_cast(record AS map<string, variant>))"
    )
    # As in the JSON parse, a generator stops downstream filters from re-evaluating this expression.
    maps_df = parsed_df.withColumn("records", F.explode(F.array(F.expr(cast_to_maps))))
    valid_df = maps_df.filter(_has_valid_records("records"))
    return (
        valid_df.filter(F.forall("records", has_valid_ids)) if id_fields else valid_df
    )


def parse_conforming_records(
    responses: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Return valid responses with no type mismatch in any expected field, including nested ones."""

    def matches_schema(record: Column) -> Column:
        return reduce(
            and_,
            (
                fits(record[json_name(field)], field.dataType)
                for field in expected_schema
            ),
        )

    return (
        parse_variant_records(responses)
        .filter(F.forall("records", matches_schema))
        .drop("records")
    )


def _has_valid_records(array_col: str) -> Column:
    return F.expr(
        f"size({array_col}) > 0 AND forall({array_col}, record -> record IS NOT NULL)"
    )
