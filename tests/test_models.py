"""Tests that the models are deterministic and accurate on held-out data."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import to_sorted_tuples
from tests.frames import comments, day, frame, posts
from tests.odd_tables import write_tables
from tierline.operators.learning import Factor, NotConvergedError, fit_logistic, kmeans
from tierline.queries import gold, monitoring
from tierline.reports import engagement, models
from tierline.schemas import AUDIT_SCHEMA


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture
def spells_folder(tmp_path) -> str:
    """Write audit logs with failure streaks, edge-case names and statuses, and negative durations."""
    rng, runs = random.Random(10), []
    for layer, table in [
        ("bronze", ""),
        ("bronze", "posts"),
        ("Bronze", "posts"),
        ("", "a b"),
    ]:
        failed = False
        for i in range(300):
            failed = rng.random() < (0.8 if failed else 0.1)
            status = (
                "FAILED" if failed else rng.choice(["SUCCESS", "SUCCESS", "failed"])
            )
            runs.append(
                (str(len(runs)), layer, table, status, None, day(i / 5), day(0), "")
            )
    return write_tables(tmp_path, {"audit_logs": runs})


@pytest.mark.parametrize("data", ["spells_folder", "larger_folder"])
def test_failure_risk_holdout_auc_is_comparable_to_previous_outcome_baseline(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    runs = pd.read_parquet(f"{folder}/audit_logs.parquet")
    runs = runs.assign(fails=runs.status == "FAILED").sort_values(
        ["start_time", "audit_id"]
    )
    runs["previous"] = runs.groupby(["layer", "table_name"]).fails.shift(
        fill_value=False
    )
    train_mask = runs.start_time < monitoring.TRAIN_BEFORE
    scored = monitoring.failure_risk(spark, folder).toArrow().to_pandas().merge(runs)

    assert sorted(scored.audit_id) == sorted(runs.audit_id[~train_mask])
    assert (scored.failed == scored.fails).all() and scored.risk.between(0, 1).all()
    baseline_auc = roc_auc(scored.previous, scored.fails)
    assert roc_auc(scored.risk, scored.fails) >= baseline_auc - 0.05
    assert scored.risk.mean() == pytest.approx(runs.fails[train_mask].mean(), abs=0.1)


def test_failure_risk_has_no_leakage_from_runs_with_same_or_later_start(
    spark, either_size
):
    rng = random.Random(6)
    history = [(rng.choice(["", "a"]), n // 3, rng.random() < 0.3) for n in range(120)]

    def score_through_day_30(flip_from_day: int, partitions: int) -> list[tuple]:
        rows = []
        for i, (table, start, failed) in enumerate(history):
            status = "FAILED" if failed != (start >= flip_from_day) else "SUCCESS"
            audit_id = f"{start:02}-{i}"
            rows.append((audit_id, "gold", table, status, None, day(start), day(0), ""))
        scored_df = models.failure_risk(
            frame(spark, AUDIT_SCHEMA, rows).repartition(partitions), day(20)
        )
        return to_sorted_tuples(
            scored_df.where("audit_id < '31'").select("audit_id", "risk")
        )

    assert score_through_day_30(30, partitions=1) == score_through_day_30(
        99, partitions=5
    )


def test_segments_have_low_inertia_and_are_ordered_by_engagement(spark, either_folder):
    histories = (
        brute_force.read_rows(either_folder, f"bronze_{n}")
        for n in ("posts", "comments")
    )
    post_counts, _, comment_counts = brute_force.compute_gold_counts(*histories)
    rows = to_sorted_tuples(gold.engagement_segments(spark, either_folder))
    assert {row[:3] for row in rows} == {
        (u, n, comment_counts.get(u, 0)) for u, n in post_counts.items()
    }

    points = np.log1p([row[1:3] for row in rows])
    segments = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == {0, 1, 2, 3} and list(centroids[:, 1]) == sorted(
        centroids[:, 1]
    )
    assert (distances.argmin(axis=1) == segments).all()
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert to_sorted_tuples(gold.engagement_segments(spark, either_folder)) == rows


def test_segment_count_is_capped_by_distinct_points(spark):
    posts_df = posts(spark, *((user, user, "", "", 1) for user in range(5)))
    segments_df = engagement.segments(posts_df, comments(spark, (1, 0, "", 1)))
    assert to_sorted_tuples(segments_df.groupBy("segment").count()) == [(0, 4), (1, 1)]


def test_error_families_cluster_messages_by_root_cause(spark, either_size, tmp_path):
    # These error messages and stack traces are synthetic test data.
    templates = [
        "Disk quota of volume {word} was exceeded by {number} bytes",
        "Login for {table} rejected: token {word} has expired\n\tat auth.check(line {number})",
        "Job aborted\nCaused by: the heap of worker {number} is too small for batch {word}",
        "Job aborted\nCaused by: no route to host {word} on attempt {number}, giving up",
        "Ungültiges Datum im Feld {word} der Tabelle {table}",
        "",
    ]
    rng, runs = random.Random(7), []
    for i in range(240):
        word = (
            rng.choice(["alpha", "bravo", "carol", "delta", "echo"]) + "xyzuvw"[i % 6]
        )
        table = rng.choice(["posts", "likes", "t_9"])
        message = templates[i % 6].format(word=word, table=table, number=i)
        runs.append((str(i), "bronze", table, "FAILED", None, day(1), day(1), message))
    runs.append(("ok", "bronze", "posts", "SUCCESS", 1, day(1), day(1), ""))

    folder = write_tables(tmp_path, {"audit_logs": runs})
    ids_by_family = defaultdict(list)
    for row in monitoring.error_families(spark, folder).collect():
        ids_by_family[row.family_id, row.family_message].append(int(row.audit_id))
        assert row.family_failures == 40
    assert sorted(map(sorted, ids_by_family.values())) == [
        list(range(n, 240, 6)) for n in range(6)
    ]


def test_fit_raises_when_not_converged(spark):
    train_df = spark.range(3_000).selectExpr("id % 5 = 0 AS label", "id % 3 AS level")
    with pytest.raises(NotConvergedError):
        fit_logistic(train_df, "label", [Factor(F.col("level"), 3)], max_iterations=1)
    single_cell_df = spark.range(50).selectExpr(
        "if(id = 0, 1e5, id) AS x", "0d AS y", "1 AS weight"
    )
    with pytest.raises(NotConvergedError):
        kmeans(single_cell_df, 4, max_iterations=1)
