"""Tests comparing connected components and PageRank influence with brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import frame
from tierline.operators.graph import connected_components
from tierline.queries import audience


def clean(folder: str, table: str) -> list[dict]:
    return brute_force.clean_rows(brute_force.read_rows(folder, table))


@pytest.mark.parametrize("max_remainder", [0, 20])
def test_connected_components_handles_chains_stars_and_self_loops(spark, max_remainder):
    shuffled_nodes = random.Random(5).sample(range(100, 180), 80)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((2**63 - 1, -n) for n in range(1, 30)),
    ]
    edges_df = frame(spark, "a bigint, b bigint", [*edges, *edges[:5], (999, 999)])
    members = defaultdict(list)
    for node, component in connected_components(edges_df, max_remainder).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, brute_force.merge_overlapping_sets(edges))
    )


@pytest.mark.parametrize("data", ["odd_folder", "sample_folder"])
def test_posts_are_grouped_transitively_by_shared_commenters(
    spark, as_if_large, request, data
):
    folder = request.getfixturevalue(data)
    posts_by_commenter = defaultdict(set)
    for comment in clean(folder, "bronze_comments"):
        commenter = comment["email"].strip(" ").encode().lower()
        posts_by_commenter[commenter or comment["postid"]].add(comment["postid"])
    groups = brute_force.merge_overlapping_sets(posts_by_commenter.values())
    expected = [(post, min(group), len(group)) for group in groups for post in group]
    assert_same_rows(audience.discussion_groups(spark, folder), expected)


def brute_force_influence(folder: str) -> list[tuple]:
    author_by_post = {
        post["id"]: post["userid"] for post in clean(folder, "bronze_posts")
    }
    users_by_email = defaultdict(set)
    for profile in brute_force.read_rows(folder, "bronze_profiles"):
        users_by_email[profile["email"]].add(profile["userid"])
    edges = [
        (src, author_by_post[comment["postid"]])
        for comment in clean(folder, "bronze_comments")
        if comment["postid"] in author_by_post
        for src in users_by_email[comment["email"]]
        - {None, author_by_post[comment["postid"]]}
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    users = {*out_degree, *in_degree}
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contribs = dict.fromkeys(
            users, sum(scores[u] for u in users - set(out_degree)) / len(users)
        )
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {user: 0.15 / len(users) + 0.85 * contribs[user] for user in users}
    return [(user, in_degree[user], scores[user]) for user in users]


def test_influence_with_shared_emails_and_self_comments(spark, odd_folder, as_if_large):
    expected = brute_force_influence(odd_folder)
    assert_same_rows(audience.user_influence(spark, odd_folder), expected)


def test_influence_with_dangling_nodes(spark, larger_folder):
    expected = brute_force_influence(larger_folder)
    assert_same_rows(audience.user_influence(spark, larger_folder), expected)
