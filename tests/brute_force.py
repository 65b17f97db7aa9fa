"""Pure-Python reference implementation of the silver and gold logic, for checks not done in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rank(value) -> tuple:
    """Return a sort key with nulls first and NaN last. Structs and lists compare element-wise."""
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    if isinstance(value, dict):
        value = list(value.values())
    return (1, tuple(map(rank, value)) if isinstance(value, list) else value)


def latest_rows(rows: Iterable[dict], key: str = "id") -> list[dict]:
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[rank(row[key])].append(row)

    def recency_key(row: dict) -> list[tuple]:
        return [rank(row[column]) for column in ["ingestion_time", *sorted(row)]]

    return [max(versions, key=recency_key) for versions in rows_by_key.values()]


def clean_rows(rows: Iterable[dict]) -> list[dict]:
    return [row for row in latest_rows(rows) if None not in row.values()]


def compute_gold_counts(
    post_history: list[dict], comment_history: list[dict]
) -> list[dict]:
    """Count posts per user, comments per post and comments received per user."""
    author_by_post = {post["id"]: post["userid"] for post in clean_rows(post_history)}
    comment_post_ids = [comment["postid"] for comment in clean_rows(comment_history)]
    recipient_ids = (
        author_by_post[post_id]
        for post_id in comment_post_ids
        if post_id in author_by_post
    )
    return [
        dict(Counter(keys))
        for keys in (author_by_post.values(), comment_post_ids, recipient_ids)
    ]


def merge_overlapping_sets(groups: Iterable[Iterable]) -> set[frozenset]:
    """Merge directly or transitively overlapping sets into connected components."""
    components: set[frozenset] = set()
    for group in map(frozenset, groups):
        overlapping = {component for component in components if component & group}
        components = components - overlapping | {group.union(*overlapping)}
    return components
