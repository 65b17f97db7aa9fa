"""The gold job and the engagement reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.lakehouse import Lakehouse
from tierline.operators.dedup import latest_per_key
from tierline.operators.split import clean_rows
from tierline.plans import gold
from tierline.plans.gold_refresh import refresh_gold
from tierline.queries.shared import union_gold_tables
from tierline.queries.sql_fragments import (
    GOLD_COUNTS_SQL,
    POST_ORDER,
    SILVER_CTES,
    silver_sql,
)
from tierline.reports import counts, engagement
from tierline.session import run_concurrently
from tierline.sources.data_folder import DataFolder
from tierline.staging import materialize

_POST_COUNTS_CTES = f"""{SILVER_CTES},
    counted AS (
        SELECT p.id AS postid, p.userid, p.title, count(c.id) AS total_comments
        FROM posts p LEFT JOIN comments c ON c.postid = p.id GROUP BY ALL)"""

_ENGAGEMENT_SQL = """
    SELECT p.userid, count(*) AS comments_received
    FROM comments c JOIN posts p ON c.postid = p.id GROUP BY 1"""


def _read_clean_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, folder)
    return clean_rows(data.posts), clean_rows(data.comments)


def aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three gold tables from clean posts and comments stored in silver."""
    lake = Lakehouse.scratch(spark)
    posts, comments = _read_clean_tables(spark, folder)
    run_concurrently(
        spark,
        lambda: lake.silver("posts_clean").overwrite(posts),
        lambda: lake.silver("comments_clean").overwrite(comments),
    )
    return union_gold_tables(gold.aggregate(lake, "posts_clean", "comments_clean"))


AGGREGATION_SQL = f"WITH {SILVER_CTES} {GOLD_COUNTS_SQL}"


def incremental_refresh(
    spark: SparkSession, folder: str, since: date = date(2025, 4, 16)
) -> DataFrame:
    """Compare stored engagement before and after merging the same recent rows twice."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)

    def apply_increment(increment_id: str, date_filter: Column) -> DataFrame:
        refresh_gold(
            lake,
            data.posts.filter(date_filter),
            data.comments.filter(date_filter),
            increment_id,
        )
        return gold.read_counts(lake, gold.USER_ENGAGEMENT)

    is_recent = F.col("ingestion_date") >= since
    before = materialize(apply_increment("initial", ~is_recent)).toDF(
        "userid", "comments_before"
    )
    apply_increment("recent", is_recent)
    after = apply_increment("recent-again", is_recent).toDF("userid", "comments_after")
    action_sql = """CASE WHEN comments_before = 0 THEN 'insert'
                     WHEN comments_after = 0 THEN 'delete'
                     WHEN comments_before = comments_after THEN 'keep'
                     ELSE 'update' END"""
    return (
        before.join(after, "userid", "full")
        .fillna(0)
        .selectExpr("*", f"{action_sql} AS action")
    )


_PREVIOUS_SILVER_CTES = silver_sql(
    "(FROM bronze_posts WHERE ingestion_date < '2025-04-16')",
    "(FROM bronze_comments WHERE ingestion_date < '2025-04-16')",
)

INCREMENTAL_REFRESH_SQL = f"""
    SELECT userid, coalesce(was.comments_received, 0) AS comments_before,
           coalesce(now.comments_received, 0) AS comments_after,
           CASE WHEN comments_before = 0 THEN 'insert' WHEN comments_after = 0 THEN 'delete'
                WHEN comments_before = comments_after THEN 'keep' ELSE 'update' END AS action
    FROM (WITH {_PREVIOUS_SILVER_CTES} {_ENGAGEMENT_SQL}) was
    FULL JOIN (WITH {SILVER_CTES} {_ENGAGEMENT_SQL}) now USING (userid)"""


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per user using the latest row of each post, including invalid rows."""
    return counts.posts_per_user(latest_per_key(DataFolder(spark, folder).posts))


USER_ACTIVITY_SQL = f"""
    WITH {SILVER_CTES} SELECT userid, count(*) AS total_posts FROM latest_posts GROUP BY 1"""


def comments_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per post using the latest row of each comment, including invalid rows."""
    return counts.comments_per_post(latest_per_key(DataFolder(spark, folder).comments))


COMMENTS_PER_POST_SQL = f"""
    WITH {SILVER_CTES}
    SELECT postid, count(*) AS total_comments FROM latest_comments GROUP BY 1"""


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments received per user using both tables' latest rows, including invalid rows."""
    posts = latest_per_key(DataFolder(spark, folder).posts)
    return counts.comments_per_author(posts, comments_per_post(spark, folder))


USER_ENGAGEMENT_SQL = f"""
    WITH {SILVER_CTES}
    SELECT p.userid, count(*) AS comments_received
    FROM latest_comments c JOIN latest_posts p ON c.postid = p.id GROUP BY 1"""


def comment_post_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Join clean comments to their clean posts and publish the result as a gold table."""
    raw_comments = DataFolder(spark, folder).comments
    detail = engagement.join_comments_to_posts(
        *_read_clean_tables(spark, folder), skewed_like=raw_comments
    )
    return gold.publish_report(Lakehouse.scratch(spark), "comment_post_detail", detail)


COMMENT_POST_DETAIL_SQL = f"""
    WITH {SILVER_CTES}
    SELECT c.id AS comment_id, c.name AS comment_name, c.email, c.body AS comment_body,
           c.ingestion_time AS comment_ingestion_time, c.postid, p.userid, p.title AS post_title,
           p.body AS post_body, p.ingestion_time AS post_ingestion_time
    FROM comments c JOIN posts p ON c.postid = p.id"""


def user_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute activity and engagement metrics for each author."""
    return engagement.scorecard(*_read_clean_tables(spark, folder))


USER_SCORECARD_SQL = f"""
    WITH {_POST_COUNTS_CTES}
    SELECT userid, count(*) AS total_posts, count(*) FILTER (total_comments = 0) AS silent_posts,
           sum(total_comments)::BIGINT AS comments_received,
           max(total_comments) AS max_post_comments, avg(total_comments) AS comments_per_post
    FROM counted GROUP BY 1"""


def top_posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top three posts by comment count."""
    return engagement.top_posts(*_read_clean_tables(spark, folder))


TOP_POSTS_PER_USER_SQL = f"""
    WITH {_POST_COUNTS_CTES}
    SELECT userid,
           row_number() OVER (PARTITION BY userid ORDER BY total_comments DESC, postid)::INT
               AS place,
           postid, title, total_comments
    FROM counted QUALIFY place <= 3"""


def engagement_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank authors by comments received, with each author's share and the cumulative share."""
    posts, comments = _read_clean_tables(spark, folder)
    return engagement.rank_by_engagement(
        counts.comments_per_author(posts, counts.comments_per_post(comments))
    )


ENGAGEMENT_RANKING_SQL = f"""
    WITH {SILVER_CTES}
    SELECT *, rank() OVER from_top AS engagement_rank,
           comments_received / sum(comments_received) OVER () AS share,
           sum(comments_received) OVER from_top / sum(comments_received) OVER () AS cumulative_share
    FROM ({_ENGAGEMENT_SQL}) WINDOW from_top AS (ORDER BY comments_received DESC)"""


def comment_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of comments per post with power-of-two buckets."""
    return engagement.comment_histogram(*_read_clean_tables(spark, folder))


COMMENT_HISTOGRAM_SQL = f"""
    WITH {_POST_COUNTS_CTES}
    SELECT if(total_comments = 0, 0, pow(2, floor(log2(total_comments + 0.5))))::BIGINT
               AS bucket_min,
           count(*) AS posts, sum(total_comments)::BIGINT AS comments
    FROM counted GROUP BY 1"""


def daily_engagement_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count new comments per author and day, with rolling seven-day and cumulative totals."""
    data = DataFolder(spark, folder)
    return engagement.daily_trend(clean_rows(data.posts), data.comments)


DAILY_ENGAGEMENT_TREND_SQL = f"""
    WITH {SILVER_CTES},
    daily AS (
        SELECT p.userid, arrival_date, count(*) AS new_comments
        FROM comments c JOIN posts p ON c.postid = p.id
        JOIN (SELECT id, min(ingestion_date) AS arrival_date FROM bronze_comments GROUP BY 1) a
          ON a.id = c.id
        GROUP BY ALL)
    SELECT d.*,
           (sum(e.new_comments) FILTER (e.arrival_date >= d.arrival_date - 6))::BIGINT
               AS comments_7d,
           sum(e.new_comments)::BIGINT AS comments_to_date
    FROM daily d JOIN daily e ON e.userid = d.userid AND e.arrival_date <= d.arrival_date
    GROUP BY ALL"""


def engagement_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute comments to the post's author as of each comment's first ingestion time."""
    data = DataFolder(spark, folder)
    return engagement.attribute_comments_at_arrival(data.posts, data.comments)


ENGAGEMENT_AT_ARRIVAL_SQL = f"""
    WITH {SILVER_CTES},
    arrivals AS (
        SELECT postid, arrived_at FROM comments
        JOIN (SELECT id, min(ingestion_time) AS arrived_at FROM bronze_comments GROUP BY 1)
        USING (id)),
    owners AS (
        FROM bronze_posts
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_time ORDER BY {POST_ORDER}) = 1)
    SELECT userid, count(*) AS comments_received
    FROM arrivals ASOF LEFT JOIN owners ON postid = id AND arrived_at >= ingestion_time
    GROUP BY 1"""


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group authors into four segments by posting activity and comments received."""
    return engagement.segments(*_read_clean_tables(spark, folder))
