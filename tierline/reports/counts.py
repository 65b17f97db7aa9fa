"""The three gold aggregates over current posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posts_per_user(posts: DataFrame) -> DataFrame:
    """Return ``userid, total_posts``. Posts with a null ``userid`` form their own group."""
    return posts.groupBy("userid").agg(F.count("*").alias("total_posts"))


def comments_per_post(comments: DataFrame) -> DataFrame:
    """Return ``postid, total_comments``, whether or not the referenced post exists."""
    return comments.groupBy("postid").agg(F.count("*").alias("total_comments"))


def comments_per_author(posts: DataFrame, comment_counts: DataFrame) -> DataFrame:
    """Return ``userid, comments_received`` for the authors of posts that have comments.

    Joins the pre-aggregated counts from ``comments_per_post`` instead of individual comments, so a
    viral post contributes one row and doesn't skew the join.
    """
    return (
        comment_counts.join(post_authors(posts), "postid")
        .groupBy("userid")
        .agg(F.sum("total_comments").alias("comments_received"))
    )


def post_authors(posts: DataFrame) -> DataFrame:
    """Return ``postid, userid`` for every post."""
    return posts.selectExpr("id AS postid", "userid")
