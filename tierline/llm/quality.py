"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. Every other rule has a grid of candidate cutoffs, defined independently of
the labels. On a labelled holdout, each cutoff gets an exact binomial (Clopper-Pearson) upper bound
on the fraction of good documents it rejects in a stratum. The bounds are Bonferroni-corrected over
all strata and cutoffs, so they hold simultaneously whichever cutoffs are selected. Cutoffs are then
selected greedily per stratum while the sum of their bounds stays within the permitted rate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column
from tierline.llm import arrays
from tierline.llm.columns import with_derived_columns
from tierline.llm.texts import Spans, TextBuffer
from tierline.staging import materialize, release

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)


class QualityRule(NamedTuple):
    """Rejects a document if the ratio of two measures, ``part / whole``, exceeds the cutoff."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]

    @property
    def score(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", (0.1, 0.2, 0.3, 0.5, 0.7)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.1, 0.2, 0.3, 0.4)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.1, 0.2, 0.3, 0.5, 0.7)),
    QualityRule(
        "non_letters", "n_non_letters", "word_chars", (0.1, 0.15, 0.2, 0.3, 0.5)
    ),
    QualityRule("long_words", "word_chars", "n_words", (7.0, 8.0, 10.0, 12.0, 20.0)),
    QualityRule("short_words", "n_words", "word_chars", (0.3, 0.4, 0.5, 0.7)),
)


class Cutoffs(NamedTuple):
    """One stratum's cutoffs by rule, and the upper bound on their false rejection rate."""

    by_rule: Mapping[str, float]
    false_rejection_bound: float


@dataclass(frozen=True)
class Calibration:
    """Cutoffs keyed by ``stratum`` column value. The ``None`` key covers all other values."""

    stratum: str
    cutoffs: Mapping[str | None, Cutoffs]


def measure_quality(documents: DataFrame) -> DataFrame:
    """Add or replace the ``MEASURES`` and ``base_failed`` columns, computed on the full ``text``.

    - ``word_chars``: code points in words. ``n_symbols``: those that are in ``SYMBOLS``.
    - ``n_capitals``: A to Z. ``n_non_letters``: non-letter ASCII characters in words.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once in the text.
    - ``base_failed``: the text has fewer than 50 words, or more than half are repeated.

    A null or empty text gets 0 for every measure and fails. Lines and trigrams are compared by
    64-bit hash. Rows are measured independently and not deduplicated. Empty input returns no rows.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )
    return with_derived_columns(
        documents, "text", _compute_measures, schema
    ).withColumn("base_failed", base_failed)


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    *,
    false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_labels: int = 300,
    max_strata: int = 1_000,
) -> Calibration:
    """Choose cutoffs from ``labels`` with ``doc_id`` and ``quality``: 1 is good, 0 is bad.

    With the given ``confidence``, simultaneously across all strata, the cutoffs reject at most a
    fraction ``false_rejection`` of the good documents that pass the base rules. This assumes the
    labelled documents are a random sample. With too few labels for any bound, no rule is selected.

    The ``max_strata`` largest ``stratum`` groups with at least ``min_labels`` good documents are
    calibrated separately. All other values, including null, are pooled into one stratum with a
    shared bound. Null labels are ignored, and a document with multiple labels is good if any label
    is good. Ties between cutoffs go to the first rule and its most lenient cutoff.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("quality").cast("int") > 0).alias("good")
    )
    exceeded = F.array(
        *(
            sum((rule.score > cutoff).cast("int") for cutoff in rule.cutoffs)
            for rule in RULES
        )
    )
    passing = measured.filter("NOT base_failed").select(
        "doc_id",
        column(stratum).cast("string").alias("stratum"),
        exceeded.alias("exceeded"),
    )
    holdout = passing.distinct().join(doc_labels.dropna(), "doc_id")
    label_counts = materialize(holdout.groupBy("stratum", "exceeded", "good").count())

    sizes = (
        label_counts.filter("good")
        .groupBy("stratum")
        .agg(F.sum("count").alias("size"))
        .dropna()
    )
    eligible_strata = sizes.filter(F.col("size") >= min_labels).orderBy(
        F.desc("size"), "stratum"
    )
    strata = [row.stratum for row in eligible_strata.limit(max_strata).collect()]
    cutoff_grids = {rule.name: rule.cutoffs for rule in RULES}
    alpha = (1 - confidence) / (
        (len(strata) + 1) * sum(map(len, cutoff_grids.values()))
    )

    def calibrate_stratum(key: tuple, stratum_counts: pa.Table) -> pa.Table:
        selected, bound = _choose_cutoffs(
            stratum_counts, cutoff_grids, false_rejection, alpha
        )
        cutoffs = pa.array([selected], pa.map_(pa.string(), pa.float64()))
        return pa.table(
            {"stratum": pa.repeat(key[0], 1), "cutoffs": cutoffs, "bound": [bound]}
        )

    # Each stratum has at most one row per label and cutoff combination, regardless of its size.
    pooled = label_counts.withColumn(
        "stratum", F.when(F.col("stratum").isin(strata), F.col("stratum"))
    )
    pooled = pooled.groupBy("stratum", "exceeded", "good").agg(
        F.sum("count").alias("count")
    )
    schema = "stratum string, cutoffs map<string, double>, bound double"
    results = (
        pooled.groupBy("stratum").applyInArrow(calibrate_stratum, schema).collect()
    )
    release(label_counts)
    return Calibration(
        stratum, {row.stratum: Cutoffs(row.cutoffs, row.bound) for row in results}
    )


def apply_quality_rules(measured: DataFrame, calibration: Calibration) -> DataFrame:
    """Add or replace the ``kept`` flag and ``rejected_by``, the name of the first failing rule.

    A score equal to its cutoff passes.
    """
    stratum = column(calibration.stratum).cast("string")
    pooled = calibration.cutoffs.get(None, Cutoffs({}, 0.0))
    by_stratum = {
        name: cutoffs
        for name, cutoffs in calibration.cutoffs.items()
        if name is not None
    }

    def to_array(cutoffs: Cutoffs) -> Column:
        return F.array(
            *(F.lit(cutoffs.by_rule.get(rule.name, float("inf"))) for rule in RULES)
        )

    map_args = [
        arg
        for name, cutoffs in by_stratum.items()
        for arg in (F.lit(name), to_array(cutoffs))
    ]
    row_cutoffs = F.coalesce(
        F.create_map(*map_args)[stratum] if by_stratum else F.lit(None),
        to_array(pooled),
    )
    reason = F.coalesce(
        F.when(F.col("base_failed"), "base"),
        *(
            F.when(rule.score > row_cutoffs[i], rule.name)
            for i, rule in enumerate(RULES)
        ),
    )
    return measured.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _choose_cutoffs(
    label_counts: pa.Table,
    cutoff_grids: Mapping[str, tuple[float, ...]],
    budget: float,
    alpha: float,
) -> tuple[dict[str, float], float]:
    """Greedily select cutoffs within ``budget`` by gain: newly rejected bad minus good documents."""
    exceeded = np.array(label_counts["exceeded"].to_pylist())
    is_good = label_counts["good"].to_numpy()
    counts = label_counts["count"].to_numpy()
    options = []
    for rule_index, (name, grid) in enumerate(cutoff_grids.items()):
        for cutoff_index, cutoff in reversed(list(enumerate(grid))):
            is_rejected = exceeded[:, rule_index] > cutoff_index
            bound = binomial_upper_bound(
                counts[is_rejected & is_good].sum(), counts[is_good].sum(), alpha
            )
            options.append((name, cutoff, bound, is_rejected))

    selected, total_bound, gains = {}, 0.0, np.where(is_good, -counts, counts)
    while options := [
        option
        for option in options
        if option[0] not in selected and total_bound + option[2] <= budget
    ]:
        name, cutoff, bound, is_rejected = max(
            options, key=lambda option: gains[option[3]].sum()
        )
        if gains[is_rejected].sum() <= 0:
            break
        selected[name], total_bound, gains[is_rejected] = cutoff, total_bound + bound, 0
    return selected, total_bound


def _compute_measures(column: pa.ChunkedArray) -> dict[str, np.ndarray]:
    texts = TextBuffer.of(column)
    words = texts.words()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_counts(mask, texts.offsets)

    is_uppercase = texts.between("A", "Z")
    is_plain = (
        is_uppercase | texts.between("a", "z") | texts.is_space() | (texts.data > 0x7F)
    )
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    n_lines, n_dup_lines = _count_lines(texts, words)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - count_per_text(texts.is_continuation()),
        "n_symbols": count_per_text(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": n_lines,
        "n_capitals": count_per_text(is_uppercase),
        "n_non_letters": count_per_text(~is_plain),
    }


def _count_lines(texts: TextBuffer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    rows = arrays.segment_ids(np.diff(lines.offsets))[has_words]
    group_ids = _ranks_within_texts(texts.hashes(lines)[has_words], rows)
    line_indices = np.arange(len(rows))
    duplicates = rows[line_indices > arrays.min_in_group(group_ids, line_indices)]
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        duplicates, minlength=len(texts)
    )


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    starts, rows = arrays.window_starts(words.offsets, REPEAT_WINDOW)
    ngram_hashes = arrays.window_hashes(texts.hashes(words), REPEAT_WINDOW)[starts]
    group_ids = _ranks_within_texts(ngram_hashes, rows)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[np.bincount(group_ids)[group_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return arrays.segment_counts(is_repeated, words.offsets)


def _ranks_within_texts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return dense group ids, shared by equal hashes within the same text."""
    return arrays.dense_ranks(arrays.mix_bits(hashes) + rows.view(np.uint64))
