"""DuckDB SQL fragments shared by the ``*_SQL`` statements of multiple queries."""

from __future__ import annotations

from collections.abc import Iterable

POST_ORDER = (
    "ingestion_time DESC, body DESC, ingestion_date DESC, title DESC, userid DESC"
)
COMMENT_ORDER = "ingestion_time DESC, body DESC, email DESC, ingestion_date DESC, name DESC, postid DESC"
PROFILE_ORDER = """ingestion_time DESC, address IS NULL, address.city DESC, address.geo IS NULL,
    address.geo.lat DESC, address.geo.lng DESC, email DESC, ingestion_date DESC, interests DESC,
    rn DESC, score DESC, userid DESC, username DESC, verified DESC"""

POST_COLUMNS = ("id", "userid", "title", "body")
COMMENT_COLUMNS = ("id", "postid", "name", "email", "body")
PROFILE_COLUMNS = (
    "userid",
    "username",
    "email",
    "address",
    "interests",
    "score",
    "rn",
    "verified",
)


def split_sql(
    source: str, order_by: str, required_columns: Iterable[str], key: str = "id"
) -> str:
    """Build SQL adding a per-key row number (``place``), destination and error reason to each row."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is NULL'" for name in required_columns
    )
    return f"""
        SELECT *,
               CASE WHEN place > 1 THEN NULL {null_checks} END AS error_reason,
               CASE WHEN place > 1 THEN 'duplicates'
                    WHEN error_reason IS NULL THEN 'clean' ELSE 'quarantine' END AS destination
        FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place
              FROM {source})"""


def profile_split_sql(
    source: str, required_columns: Iterable[str] = PROFILE_COLUMNS
) -> str:
    return split_sql(source, PROFILE_ORDER, required_columns, "userid")


def silver_sql(posts: str = "bronze_posts", comments: str = "bronze_comments") -> str:
    """Build CTEs for the split, latest and clean rows of posts and comments."""
    return f"""
        split_posts AS ({split_sql(posts, POST_ORDER, POST_COLUMNS)}),
        split_comments AS ({split_sql(comments, COMMENT_ORDER, COMMENT_COLUMNS)}),
        latest_posts AS (FROM split_posts WHERE place = 1),
        latest_comments AS (FROM split_comments WHERE place = 1),
        posts AS (FROM split_posts WHERE destination = 'clean'),
        comments AS (FROM split_comments WHERE destination = 'clean')"""


SILVER_CTES = silver_sql()

GOLD_COUNTS_SQL = """
    SELECT 'user_activity' AS gold_table, userid AS key_id, count(*) AS total FROM posts GROUP BY 2
    UNION ALL SELECT 'comments_per_post', postid, count(*) FROM comments GROUP BY 2
    UNION ALL SELECT 'user_engagement', p.userid, count(*)
              FROM comments c JOIN posts p ON c.postid = p.id GROUP BY 2"""


def _is_record_sql(json_expr: str, id_fields: Iterable[str]) -> str:
    """Build a predicate matching JSON objects whose ids are absent, null or 64-bit integers."""
    id_checks = (
        f"""(coalesce(json_type({json_expr}, '$.{name}'), 'NULL') = 'NULL'
             OR json_type({json_expr}, '$.{name}') IN ('BIGINT', 'UBIGINT')
                AND try_cast({json_expr} ->> '$.{name}' AS BIGINT) IS NOT NULL)"""
        for name in id_fields
    )
    return " AND ".join(
        [f"coalesce(json_type({json_expr}), 'NULL') = 'OBJECT'", *id_checks]
    )


def records_sql(*id_fields: str) -> str:
    """Build CTEs for all payload array ``elements`` and the ``records`` of fully valid responses."""
    return f"""
        elements AS (
            SELECT response_id, table_name, fetched_at AS ingestion_time,
                   (fetched_at AT TIME ZONE 'UTC')::DATE AS ingestion_date,
                   unnest(items) AS record, generate_subscripts(items, 1)::INT AS record_no
            FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS items
                  FROM api_responses WHERE http_status < 400)),
        records AS (
            FROM elements
            QUALIFY bool_and({_is_record_sql("record", id_fields)})
                    OVER (PARTITION BY response_id))"""


POST_FIELDS = """(record ->> '$.id')::BIGINT AS id, (record ->> '$.userId')::BIGINT AS userid,
    record ->> '$.title' AS title, record ->> '$.body' AS body, ingestion_time, ingestion_date"""
COMMENT_FIELDS = """(record ->> '$.id')::BIGINT AS id, (record ->> '$.postId')::BIGINT AS postid,
    record ->> '$.name' AS name, record ->> '$.email' AS email, record ->> '$.body' AS body,
    ingestion_time, ingestion_date"""


def parsed_lines_sql(source: str) -> str:
    """Build SQL adding a ``record`` column: ``raw_line`` if it is valid comment JSON, else null."""
    return f"""
        SELECT *, CASE WHEN {_is_record_sql("parsed", ["id", "postId"])} THEN parsed END AS record
        FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS parsed FROM {source})"""
