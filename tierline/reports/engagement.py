"""Activity and engagement metrics for authors and posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key, latest_with_aggregates
from tierline.operators.learning import kmeans, nearest_centre
from tierline.operators.skew import lookup_join
from tierline.operators.split import valid_rows
from tierline.operators.temporal import as_of_join
from tierline.operators.timeline import running_max
from tierline.reports.counts import post_authors, comments_per_post
from tierline.session import run_concurrently
from tierline.staging import materialize, materialize_and_count


def with_comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``postid, userid, title, total_comments`` per post, with 0 if it has no comments."""
    return (
        posts.selectExpr("id AS postid", "userid", "title")
        .join(comments_per_post(comments), "postid", "left")
        .fillna(0, "total_comments")
    )


def join_comments_to_posts(
    posts: DataFrame, comments: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join each comment to its post, prefixing column names to avoid ambiguity.

    Comments on a viral post are spread across tasks to mitigate skew. If ``comments`` is expensive
    to compute, pass its source as ``skewed_like`` to detect hot keys there instead.
    """
    left = comments.selectExpr(
        "id AS comment_id",
        "name AS comment_name",
        "email",
        "body AS comment_body",
        "ingestion_time AS comment_ingestion_time",
        "postid",
    )
    right = posts.selectExpr(
        "id AS postid",
        "userid",
        "title AS post_title",
        "body AS post_body",
        "ingestion_time AS post_ingestion_time",
    )
    joined = lookup_join(
        left, right, ["postid"], scatter_by=["comment_id"], skewed_like=skewed_like
    )
    return joined.select(*left.columns, *right.columns[1:])


def scorecard(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return activity and engagement metrics per author, even if they received no comments."""
    return (
        with_comment_counts(posts, comments)
        .groupBy("userid")
        .agg(
            F.count("*").alias("total_posts"),
            F.count_if(F.col("total_comments") == 0).alias("silent_posts"),
            F.sum("total_comments").alias("comments_received"),
            F.max("total_comments").alias("max_post_comments"),
        )
        .selectExpr("*", "comments_received / total_posts AS comments_per_post")
    )


def top_posts(posts: DataFrame, comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each author's ``top_n`` posts by comment count, breaking ties by lowest id.

    Spark applies the limit in every task before the shuffle, so prolific authors cause no skew.
    """
    rank_window = Window.partitionBy("userid").orderBy(
        F.desc("total_comments"), "postid"
    )
    return (
        with_comment_counts(posts, comments)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("userid", "place", "postid", "title", "total_comments")
    )


def rank_by_engagement(engagement: DataFrame) -> DataFrame:
    """Add rank, share and cumulative share to each row of ``userid, comments_received``.

    The unpartitioned window sorts distinct totals rather than users, which bounds its size. These
    totals sum to at most the comment count n, so there are fewer than sqrt(2n) of them: under
    1.5 million for a trillion comments.
    """
    rank_window = Window.orderBy(F.desc("comments_received"))
    global_window = Window.partitionBy()
    user_count = F.col("count")
    received = F.col("comments_received")
    comment_sum = F.sum(user_count * received)
    engagement = materialize(engagement)
    ranks, rank_count = materialize_and_count(
        engagement.groupBy(received)
        .count()
        .select(
            received,
            (1 + F.sum(user_count).over(rank_window) - user_count).alias(
                "engagement_rank"
            ),
            (received / comment_sum.over(global_window)).alias("share"),
            (comment_sum.over(rank_window) / comment_sum.over(global_window)).alias(
                "cumulative_share"
            ),
        )
    )
    ranked = lookup_join(
        engagement,
        ranks,
        ["comments_received"],
        scatter_by=["userid"],
        lookup_rows=rank_count,
    )
    return ranked.select("userid", *ranks.columns)


def comment_histogram(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count posts and comments per comment-count bucket: 0, 1, 2 to 3, 4 to 7 and so on."""
    bucket_min_sql = (
        "if(total_comments = 0, 0, shiftleft(1L, length(bin(total_comments)) - 1))"
    )
    return (
        with_comment_counts(posts, comments)
        .groupBy(F.expr(bucket_min_sql).alias("bucket_min"))
        .agg(F.count("*").alias("posts"), F.sum("total_comments").alias("comments"))
    )


def daily_trend(posts: DataFrame, comment_history: DataFrame) -> DataFrame:
    """Count clean comments per author and first ingestion date, with seven-day and running totals.

    Pre-aggregation limits the join and window inputs to one row per day for each post or author.
    """
    latest = latest_with_aggregates(
        comment_history, ["id"], arrival_date=F.min("ingestion_date")
    )
    author_window = Window.partitionBy("userid").orderBy(F.unix_date("arrival_date"))
    return (
        valid_rows(latest)
        .groupBy("postid", "arrival_date")
        .count()
        .join(post_authors(posts), "postid")
        .groupBy("userid", "arrival_date")
        .agg(F.sum("count").alias("new_comments"))
        .select(
            "*",
            F.sum("new_comments")
            .over(author_window.rangeBetween(-6, 0))
            .alias("comments_7d"),
            F.sum("new_comments").over(author_window).alias("comments_to_date"),
        )
    )


def attribute_comments_at_arrival(
    post_history: DataFrame, comment_history: DataFrame
) -> DataFrame:
    """Count clean comments by the post's owner as of each comment's first ingestion.

    If the post had not been ingested yet or had no author, the comment counts under a null user.
    """
    latest = latest_with_aggregates(
        comment_history, ["id"], moment=F.min("ingestion_time")
    )
    arrivals = valid_rows(latest).groupBy("postid", "moment").count()
    owners = latest_per_key(
        post_history.dropna(subset="id"), ["id", "ingestion_time"]
    ).selectExpr(
        "id AS postid",
        "ingestion_time AS moment",
        "struct(ingestion_time, userid) AS ownership",
    )
    arrivals, owners = run_concurrently(
        arrivals.sparkSession,
        partial(materialize, arrivals),
        partial(materialize, owners),
    )
    return (
        as_of_join(
            arrivals,
            owners,
            ["postid"],
            "moment",
            owner=running_max(F.col("ownership")),
        )
        .groupBy("owner.userid")
        .agg(F.sum("count").alias("comments_received"))
    )


def segments(posts: DataFrame, comments: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster authors with k-means on log-scaled counts of posts and comments received.

    Segments are numbered in ascending order of comments received. Authors with equal counts are
    merged into one weighted point, so the iterations run on far fewer rows than there are authors.
    """
    measures = ["total_posts", "comments_received"]
    features = {"x": F.log1p("total_posts"), "y": F.log1p("comments_received")}
    users = materialize(scorecard(posts, comments).select("userid", *measures))
    weighted_points = users.groupBy(*measures).agg(F.count("*").alias("weight"))
    centres = kmeans(materialize(weighted_points.withColumns(features)), num_segments)
    segment = nearest_centre(centres)["cluster"] if centres else F.lit(0)
    return users.withColumns(features).select(
        "userid", *measures, segment.alias("segment")
    )
