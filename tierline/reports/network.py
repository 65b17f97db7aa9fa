"""Graph analytics on users and posts connected by comments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import commenter
from tierline.operators.graph import connected_components, pagerank
from tierline.operators.skew import lookup_join, with_key_aggregates
from tierline.reports.counts import post_authors
from tierline.session import run_concurrently
from tierline.staging import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)


def discussion_groups(comments: DataFrame) -> DataFrame:
    """Group posts into connected components by shared commenters, keyed by minimum post id.

    Each of a commenter's posts is linked to the one with the lowest id, which connects them without
    generating all pairs.
    """
    post_commenters = materialize(
        comments.select("postid", commenter("email").alias("commenter")).distinct()
    )
    edges = with_key_aggregates(
        post_commenters.dropna(),
        ["commenter"],
        scatter_by=["postid"],
        anchor=F.min("postid"),
    )
    components = connected_components(edges.selectExpr("postid AS a", "anchor AS b"))
    posts = materialize(
        post_commenters.selectExpr("postid AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS postid", "coalesce(component, node) AS component")
    )
    aggregates = {"group_id": F.min("postid"), "group_size": F.count("*")}
    grouped = with_key_aggregates(
        posts, ["component"], scatter_by=["postid"], **aggregates
    )
    return grouped.drop("component")


def influence(
    posts: DataFrame,
    comments: DataFrame,
    profile_history: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank for every user who gives or receives a vote.

    A comment counts as one vote for the post's author from each other user whose profile has ever
    had the comment's email address.
    """
    user_emails, comment_counts = run_concurrently(
        posts.sparkSession,
        partial(
            materialize, profile_history.select("userid", "email").dropna().distinct()
        ),
        partial(materialize, comments.groupBy("postid", "email").count()),
    )
    received_counts, max_voters_per_email = materialize_and_aggregate(
        _count_comments_by_email(post_authors(posts), comment_counts, user_emails),
        F.max("voters"),
    )
    users, user_count = materialize_and_count(
        _vote_totals(user_emails, received_counts)
    )
    if not user_count:
        return users.select("userid", "votes_received", F.lit(0.0).alias("influence"))

    voters = users.filter("votes_given > 0")
    voter_emails = lookup_join(
        user_emails, voters, ["userid"], scatter_by=["email"], lookup_rows=user_count
    )
    if max_voters_per_email == 1:
        hops = [_build_direct_vote_edges(voter_emails, received_counts)]
    else:
        hops = _build_two_hop_vote_edges(voter_emails, received_counts, voters)
    nodes = users.selectExpr("userid AS node", "votes_given > 0 AS has_links")
    scores = pagerank(nodes, user_count, hops, iterations, damping).toDF(
        "userid", "influence"
    )
    return users.select("userid", "votes_received").join(scores, "userid")


def _build_direct_vote_edges(
    voter_emails: DataFrame, received_counts: DataFrame
) -> DataFrame:
    """Build voter-to-author edges: at most one per comment if no email address is shared."""
    voters = voter_emails.selectExpr("email", "userid AS node", "votes_given")
    return (
        lookup_join(received_counts, voters, ["email"], scatter_by=["userid"])
        .filter("node != userid")
        .selectExpr("node", "userid AS target", "comments / votes_given AS weight")
    )


def _build_two_hop_vote_edges(
    voter_emails: DataFrame, received_counts: DataFrame, voters: DataFrame
) -> list[DataFrame]:
    """Build the two-hop equivalent of the direct edges, avoiding a many-to-many join on email.

    Scores propagate from voters to authors through one intermediate node per email address. An
    additional per-user node with a negative outgoing weight cancels self-votes.
    """
    email_node = "concat(email, ' address')"
    self_vote_node = "concat(userid, ' private')"
    self_voters = voters.filter("own_comments > 0")
    first_hop = voter_emails.selectExpr("userid", email_node, "1 / votes_given").union(
        self_voters.selectExpr("userid", self_vote_node, "1 / votes_given")
    )
    second_hop = received_counts.selectExpr(
        email_node, "userid", "double(comments)"
    ).union(self_voters.selectExpr(self_vote_node, "userid", "double(-own_comments)"))
    return [hop.toDF("node", "target", "weight") for hop in (first_hop, second_hop)]


def _count_comments_by_email(
    authors: DataFrame, comment_counts: DataFrame, user_emails: DataFrame
) -> DataFrame:
    """Count comments per known user email and author, as ``email, userid, voters, comments``."""
    voter_counts = user_emails.groupBy("email").agg(F.count("*").alias("voters"))
    matched = lookup_join(
        comment_counts, voter_counts, ["email"], scatter_by=["postid"]
    )
    return (
        lookup_join(
            matched,
            authors,
            ["postid"],
            scatter_by=["email"],
            skewed_like=comment_counts,
        )
        .groupBy("email", "userid", "voters")
        .agg(F.sum("count").alias("comments"))
    )


def _vote_totals(user_emails: DataFrame, received_counts: DataFrame) -> DataFrame:
    """Count votes given, votes received and comments on own posts for each user with any votes."""
    email_totals = received_counts.groupBy("email").agg(
        F.sum("comments").alias("comments")
    )
    given_counts = lookup_join(
        user_emails, email_totals, ["email"], scatter_by=["userid"]
    )
    self_votes = received_counts.join(user_emails, ["email", "userid"])
    return (
        given_counts.selectExpr("userid", "comments AS given", "0L AS got", "0L AS own")
        .union(received_counts.selectExpr("userid", "0L", "comments * voters", "0L"))
        .union(self_votes.selectExpr("userid", "-comments", "-comments", "comments"))
        .groupBy("userid")
        .agg(
            F.sum("given").alias("votes_given"),
            F.sum("got").alias("votes_received"),
            F.sum("own").alias("own_comments"),
        )
        .filter("votes_given > 0 OR votes_received > 0")
    )
