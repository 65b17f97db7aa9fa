from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import frame
from tests.llm.corpora import documents
from tierline.llm import quality, queries
from tierline.llm.quality import (
    binomial_upper_bound,
    calibrate,
    apply_quality_rules,
    measure_quality,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def make_distinct_words(num_words: int, num_symbols: int = 0) -> str:
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"{i:06}".translate(digits_to_letters) + "#" * (i < num_symbols)
        for i in range(num_words)
    )


def test_quality_metrics_for_edge_case_texts(spark):
    expected = [
        (None, 0, 0, 0, 0, 0, True),
        (None, 0, 0, 0, 0, 0, True),
        ("", 0, 0, 0, 0, 0, True),
        ("é🙂 <a|b>\u00a0c", 2, 9, 3, 0, 0, True),
        ("x\n \n \n\nx\nx\r\nx", 4, 4, 0, 2, 4, True),
        ("a b c d a b c", 7, 7, 0, 0, 6, True),
        ("a b c", 3, 3, 0, 0, 0, True),
        (make_distinct_words(49), 49, 294, 0, 0, 0, True),
        (make_distinct_words(25) + " z" * 25, 50, 175, 0, 0, 25, False),
        (make_distinct_words(25) + " z" * 26, 51, 176, 0, 0, 26, True),
        (
            make_distinct_words(200_000) + " " + make_distinct_words(3),
            200_003,
            1_200_018,
            0,
            0,
            6,
            False,
        ),
    ]
    input_df = documents(spark, [(None, text) for text, *_ in expected]).coalesce(1)
    metrics_df = measure_quality(
        input_df.withColumns({"n_words": F.lit("old"), "derived": F.lit(1)})
    )
    assert_same_rows(
        metrics_df.filter("derived = 1").select("text", *BASE_COLUMNS), expected
    )


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 100), (40, 900)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    probs = (
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert sum(probs) == pytest.approx(0.01)


def test_cutoffs_bound_false_rejection_rate_across_holdouts():
    """Scores of good documents are uniform, so a cutoff c has a false rejection rate of 1 - c.

    Scores of bad documents push the selection toward lower cutoffs.
    """
    rng = np.random.default_rng(1)
    candidate_cutoffs = (0.9, 0.94, 0.96, 0.98, 0.99)
    rejection_rates = []
    for _ in range(100):
        scores = np.concatenate([rng.random(500), 0.9 + rng.random(2_000) / 10])
        exceeded = np.searchsorted(candidate_cutoffs, scores)[:, None].tolist()
        is_good = np.arange(len(scores)) < 500
        histogram = pa.table(
            {"exceeded": exceeded, "good": is_good, "count": [1] * len(scores)}
        )
        cutoffs, _ = quality._choose_cutoffs(
            histogram, {"rule": candidate_cutoffs}, 0.05, 0.05 / len(candidate_cutoffs)
        )
        rejection_rates.append(1 - cutoffs.get("rule", 1))
    assert (
        np.mean(np.array(rejection_rates) > 0.05) <= 0.05
        and np.median(rejection_rates) > 0.01
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    groups = [
        ("prose", 0, 1, 300),
        ("prose", 40, 0, 30),
        ("code", 40, 1, 300),
        ("code", 60, 0, 30),
    ]
    groups += [("rare", 0, 1, 10), (None, 60, 0, 10)]
    groups += [("prose", 20, None, 1), ("prose", 21, None, 1)]
    rows = [group[:3] for group in groups for _ in range(group[3])]
    doc_rows = [
        (i, make_distinct_words(100, num_symbols), lang)
        for i, (lang, num_symbols, _) in enumerate(rows)
    ]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(i, label) for i, (*_, label) in enumerate(rows)] + [(0, 0)],
    )
    metrics_df = measure_quality(
        documents(spark, doc_rows).withColumn("kept", F.lit("old"))
    )
    calibration = calibrate(metrics_df, labels_df)
    cutoffs_by_stratum = {
        stratum: cutoffs.by_rule for stratum, cutoffs in calibration.cutoffs.items()
    }
    assert cutoffs_by_stratum == {
        "prose": {"symbols": 0.2},
        "code": {"symbols": 0.5},
        None: {},
    }
    assert 0 < calibration.cutoffs["prose"].false_rejection_bound <= 0.05
    rejected_df = apply_quality_rules(metrics_df, calibration).filter("NOT kept")
    assert_same_rows(
        rejected_df.groupBy("lang", "n_symbols", "rejected_by").count(),
        [
            ("prose", 40, "symbols", 30),
            ("prose", 21, "symbols", 1),
            ("code", 60, "symbols", 30),
        ],
    )


def test_only_base_rules_apply_without_labels(spark):
    metrics_df = measure_quality(
        documents(spark, {1: make_distinct_words(60, 60), 2: "short"})
    )
    calibration = calibrate(metrics_df, frame(spark, LABEL_SCHEMA, []))
    result_df = apply_quality_rules(metrics_df, calibration).select(
        "doc_id", "kept", "rejected_by"
    )
    assert_same_rows(result_df, [(1, True, None), (2, False, "base")])
    assert apply_quality_rules(
        measure_quality(documents(spark, {})), calibration
    ).isEmpty()


def test_query_matches_reference_sql_and_separates_quality_labels(spark, larger_folder):
    result_df = queries.quality_verdicts(spark, larger_folder)
    assert_matches_sql(
        result_df.select("doc_id", *BASE_COLUMNS),
        queries.QUALITY_MEASURES_SQL,
        larger_folder,
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    labels_df = spark.read.parquet(f"{larger_folder}/labels.parquet")
    base_passed_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        base_passed_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
