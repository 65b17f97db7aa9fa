"""Reports on API responses, including page health, source deletions and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from tierline.functions.times import utc_date
from tierline.functions.variants import json_kind
from tierline.operators.timeline import SkewAwareWindow, over_following_rows, nearest
from tierline.schemas import ID_FIELDS
from tierline.sources.json_text import with_json
from tierline.sources.responses import answer, validate_responses, parse_variant_records


def page_health(responses: DataFrame) -> DataFrame:
    """Return total, failed and unchanged fetch counts and the last change time for each URL.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    order_by = ["fetched_at", "response_id"]
    fetches = responses.select("url", *order_by, F.sha2(answer(), 256).alias("answer"))
    is_change = F.expr("answer IS NOT NULL AND answer IS DISTINCT FROM previous")
    return (
        SkewAwareWindow(responses, ["url"], order_by)
        .scan(fetches, previous=nearest(F.col("answer")))
        .groupBy("url")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.isnull("answer")).alias("failed_fetches"),
            F.count_if(F.expr("answer = previous")).alias("unchanged_fetches"),
            F.max(F.when(is_change, F.col("fetched_at"))).alias("last_changed_at"),
        )
    )


def pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Return pages whose latest fetch failed to load, with the cause.

    The result can be passed directly to ``fetch_pages``.
    """
    loaded_at = F.when(F.isnull("cause"), F.col("fetched_at"))
    return (
        validate_responses(responses)
        .groupBy("table_name", "url")
        .agg(
            F.max(F.struct("fetched_at", "response_id", "cause")).alias("last_fetch"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
        .filter("last_fetch.cause IS NOT NULL")
        .selectExpr(
            "table_name",
            "url",
            "last_fetch.cause",
            "last_fetch.fetched_at AS failed_at",
            "last_loaded_at",
        )
    )


def find_deleted_records(responses: DataFrame) -> DataFrame:
    """Return previously seen ids that are missing from every page's latest loaded response.

    Each row has the ``url`` and time the id was last seen; ``deleted_at`` is the time of that
    page's next load. Failed fetches and ids that reappear or move to another page are not treated
    as deletions.
    """
    page_keys = ["table_name", "url"]
    order_by = ["fetched_at", "response_id"]
    ids = F.expr(
        "array_distinct(transform(records, record -> bigint(record['id']))) AS ids"
    )
    loaded_pages = parse_variant_records(responses, ID_FIELDS).select(
        *page_keys, *order_by, ids
    )
    next_load = over_following_rows(nearest(F.col("fetched_at")))
    occurrence = F.struct(*order_by, "url", "next_load")
    return (
        SkewAwareWindow(responses, page_keys, order_by)
        .scan(loaded_pages, next_load=next_load)
        .withColumn("id", F.explode(F.array_compact("ids")))
        .groupBy("table_name", "id")
        .agg(
            F.max(occurrence).alias("last"),
            F.every(F.isnotnull("next_load")).alias("is_gone"),
        )
        .filter("is_gone")
        .selectExpr(
            "table_name",
            "id",
            "last.url",
            "last.fetched_at AS last_seen_at",
            "last.next_load AS deleted_at",
        )
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report when each field and JSON type was seen per endpoint, and flag added or removed ones."""
    table_window = Window.partitionBy("table_name")
    return (
        _extract_field_types(responses)
        .groupBy("table_name", "field_name", "json_kind")
        .agg(
            F.count("*").alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .select(
            "*",
            (F.col("first_day") > F.min("first_day").over(table_window)).alias(
                "appeared"
            ),
            (F.col("last_day") < F.max("last_day").over(table_window)).alias(
                "vanished"
            ),
        )
        .filter("field_name IS NOT NULL")
    )


def _extract_field_types(responses: DataFrame) -> DataFrame:
    """Return one row per object field with its JSON type. Empty objects get a null field name.

    VARIANT can't distinguish integers wider than 64 bits from decimals, so the few payloads that
    may contain one are also parsed with string values.
    """
    long_number_payload = F.expr("if(payload RLIKE '[0-9]{19}', payload, NULL)")
    text_schema = ArrayType(MapType(StringType(), StringType()))
    parsed = with_json(
        parse_variant_records(responses), "spelled", long_number_payload, text_schema
    )
    objects = parsed.select(
        "table_name",
        utc_date("fetched_at").alias("day"),
        F.expr(
            "inline(arrays_zip(records, coalesce(spelled, array()))) AS (record, spelling)"
        ),
    )
    fields = objects.selectExpr("*", "explode_outer(record) AS (field_name, value)")
    is_wide_integer = (
        "json_kind = 'decimal' AND spelling[field_name] RLIKE '^-?[0-9]+$'"
    )
    return (
        fields.withColumn("json_kind", json_kind(F.col("value")))
        .withColumn("json_kind", F.expr(f"if({is_wide_integer}, 'integer', json_kind)"))
        .select("table_name", "day", "field_name", "json_kind")
    )


def explode_profile_interests(profiles: DataFrame) -> DataFrame:
    """Flatten bronze profiles to one row per interest; ``interest_no`` is 0 if there are none."""
    interests = profiles.selectExpr(
        "*", "posexplode_outer(interests) AS (position, interest)"
    )
    return interests.selectExpr(
        "response_id",
        "record_no",
        "coalesce(position + 1, 0) AS interest_no",
        "userid",
        "address.city",
        "address.geo.lat",
        "address.geo.lng",
        "interest",
    )
