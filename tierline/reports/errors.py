"""Clustering of failed runs into error families by message and stack trace similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.runs import SOURCE_KEYS, failed
from tierline.functions.text import ascii_lower, mask_variable_tokens
from tierline.operators.graph import connected_components
from tierline.operators.skew import lookup_join, with_key_aggregates
from tierline.staging import materialize

# Weight of the stack traces in the similarity score when both messages have one.
TRACE_WEIGHT = 0.3


def error_families(runs: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Assign each failed run to an error family, inferring the number of families from the data.

    The unindented lines of a message, including causes, are masked to form a template. The indented
    lines are its stack trace, and each template keeps the frames shared by most of its traces.
    Each word's representative is the most frequent template containing it. A template is linked to
    its words' representatives if they meet ``min_similarity``, and each connected component is a
    family. This needs at most one comparison per word of a template, avoiding an all-pairs join.

    A family is labelled with its most frequent template, and ``family_id`` is that template's hash.
    """
    failures = materialize(_parse_error_messages(runs.filter(failed())))
    templates = materialize(_aggregate_templates(failures))
    components = connected_components(
        _link_to_representatives(templates, min_similarity)
    )
    members = materialize(
        templates.join(components, "node", "left").selectExpr(
            "node", "template", "failures", "coalesce(component, node) AS component"
        )
    )
    families = with_key_aggregates(
        members,
        ["component"],
        scatter_by=["node"],
        typical=F.max(F.struct("failures", "node", "template")),
        family_failures=F.sum("failures"),
    ).selectExpr(
        "node",
        "typical.node AS family_id",
        "typical.template AS family_message",
        "family_failures",
    )
    labelled = lookup_join(failures, families, ["node"], scatter_by=["audit_id"])
    return labelled.drop("node", "template", "frames")


def _parse_error_messages(failures: DataFrame) -> DataFrame:
    """Parse each run's message into ``template``, ``frames`` and the template hash ``node``."""
    masked_message = mask_variable_tokens(F.col("error_message"), F.col("table_name"))
    run_columns = ["audit_id", *SOURCE_KEYS, "start_time"]
    return (
        failures.select(
            *run_columns, F.split(masked_message, r"[\r\n]+").alias("lines")
        )
        .selectExpr(
            *run_columns,
            r"trim(array_join(filter(lines, line -> line NOT RLIKE r'^\s'), ' ')) AS template",
            r"array_distinct(filter(lines, line -> line RLIKE r'^\s')) AS frames",
        )
        .withColumn("node", F.xxhash64("template"))
    )


def _aggregate_templates(failures: DataFrame) -> DataFrame:
    """Return ``node, template, failures, words, frames``, with one row per template."""
    template_counts = failures.groupBy("node").agg(
        F.min("template").alias("template"),
        F.count("*").alias("failures"),
        F.count_if(F.size("frames") > 0).alias("traces"),
    )
    frames = failures.select("node", F.explode("frames").alias("frame"))
    frame_counts = (
        frames.groupBy("node", "frame")
        .agg(F.count("*").alias("seen"))
        .filter("seen > 1")
    )
    # Keeping only frames in over half the traces bounds each list to twice the mean trace length.
    common_frames = (
        lookup_join(
            frame_counts,
            template_counts,
            ["node"],
            scatter_by=["frame"],
            skewed_like=failures,
        )
        .filter("2 * seen > traces")
        .groupBy("node")
        .agg(F.collect_list("frame").alias("frames"))
    )
    words = F.regexp_extract_all(
        ascii_lower(F.col("template")), F.lit(r"[\p{L}\p{M}_]+"), 0
    )
    return template_counts.join(common_frames, "node", "left").select(
        "node", "template", "failures", F.array_distinct(words).alias("words"), "frames"
    )


def _link_to_representatives(templates: DataFrame, min_similarity: float) -> DataFrame:
    template_words = templates.select(
        "node", "failures", F.explode("words").alias("word")
    )
    representative = F.max(F.struct("failures", "node"))
    candidates = materialize(
        with_key_aggregates(
            template_words, ["word"], scatter_by=["node"], champion=representative
        )
        .selectExpr("node AS a", "champion.node AS b")
        .filter("a != b")
        .distinct()
    )
    left = templates.selectExpr("node AS a", "words AS a_words", "frames AS a_frames")
    right = templates.selectExpr("node AS b", "words AS b_words", "frames AS b_frames")
    pairs = lookup_join(candidates, right, ["b"], scatter_by=["a"]).join(left, "a")
    word_score = _jaccard_similarity("a_words", "b_words")
    frame_score = _jaccard_similarity("a_frames", "b_frames")
    similarity = (1 - TRACE_WEIGHT) * word_score + TRACE_WEIGHT * F.coalesce(
        frame_score, word_score
    )
    return pairs.filter(similarity >= min_similarity).select("a", "b")


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    intersection = F.array_intersect(left_col, right_col)
    union = F.array_union(left_col, right_col)
    return F.try_divide(F.array_size(intersection), F.array_size(union))
