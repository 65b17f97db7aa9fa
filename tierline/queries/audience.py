"""Audience reports: distinct commenters, hot posts, user influence and discussion groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.lakehouse import Lakehouse
from tierline.operators.split import clean_rows
from tierline.plans.gold import publish_report
from tierline.reports import network, sketches
from tierline.sources.data_folder import DataFolder


def distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct commenters per day, per week and overall from stored daily sketches."""
    daily_sketches = sketches.daily_commenter_sketches(
        DataFolder(spark, folder).comments
    )
    stored_sketches = publish_report(
        Lakehouse.scratch(spark), "commenter_sketches", daily_sketches
    )
    return sketches.commenters_per_period(stored_sketches)


def hot_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find posts that account for roughly 1% or more of the raw comment rows."""
    return sketches.heavy_hitters(DataFolder(spark, folder).comments, "postid")


def user_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users by comments received, weighted by each commenter's own influence."""
    data = DataFolder(spark, folder)
    return network.influence(
        clean_rows(data.posts), clean_rows(data.comments), data.profiles
    )


def discussion_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group posts that are connected, directly or transitively, by shared commenters."""
    return network.discussion_groups(clean_rows(DataFolder(spark, folder).comments))
