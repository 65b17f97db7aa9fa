from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, read_texts, split_words
from tierline.llm import queries
from tierline.staging import materialize


def test_each_stage_transforms_previous_stage_output(spark, larger_folder, plain_ids):
    words = list(
        dict.fromkeys(split_words(" ".join(read_texts(larger_folder).values()).lower()))
    )
    alpha_words = [word for word in words if word.isalpha()]
    article, passage, prefix, suffix = (
        " ".join(alpha_words[i : i + 200]) for i in range(0, 800, 200)
    )
    long_text = " ".join(alpha_words[800:])
    rows = [
        (1, article, "en", "a"),
        (1, article, "en", "a"),
        (2, apply_random_edits(article, 1, 1), "en", "a"),
        (3, f"{prefix} {passage}", None, "b"),
        (4, f"{passage}\n{suffix}", "en", None),
        (5, long_text, "en", "b"),
        (6, "buy it now " * 40, "en", "a"),
        (7, None, None, None),
        (8, "", "en", "a"),
        (None, suffix, "en", "a"),
    ]
    docs = documents(spark, rows)
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("row", "kept", "n_removed", "size")}
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, larger_folder))
        results[name] = docs.collect()

    def count_doc_ids(stage_name: str) -> Counter:
        return Counter(row.doc_id for row in results[stage_name])

    assert count_doc_ids("quality_rules") == Counter([1, 1, 2, 3, 4, 5, None])
    assert count_doc_ids("ngram_jaccard_join") == Counter([1, 3, 4, 5])
    deduped = {row.doc_id: row.text for row in results["suffix_array_dedup"]}
    assert deduped == {
        1: article,
        3: f"{prefix} {passage}",
        4: f"\n{suffix}",
        5: long_text,
    }

    mixed = results["source_mixing"]
    assert count_doc_ids("source_mixing")[1] == count_doc_ids("source_mixing")[4] == 3
    assert sum(len(split_words(row.text)) for row in mixed) == len(
        split_words(" ".join(deduped.values()))
    )
    assert all(
        row.n_chars == len(row.text) and row.kept == row.row == "own" for row in mixed
    )
    num_packed_tokens = sum(segment.length for segment in results["packing"])
    assert num_packed_tokens == sum(len(plain_ids(row.text)) + 1 for row in mixed)


def test_quality_stage_drops_documents_rejected_by_calibrated_rules(
    spark, larger_folder
):
    docs = spark.read.parquet(f"{larger_folder}/documents.parquet")
    quality_df = queries.quality_verdicts(spark, larger_folder)
    assert not quality_df.filter("NOT base_failed AND NOT kept").isEmpty()
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, larger_folder)
    assert_same_rows(
        filtered_df, docs.join(quality_df.filter("kept"), "doc_id", "semi")
    )


def test_all_stages_handle_empty_input(spark, sample_folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, {}), sample_folder).isEmpty()


def test_end_to_end_run_produces_densely_packed_sequences(spark, sample_folder):
    segments_df = corpus_pipeline.run(spark, sample_folder)
    lengths = [
        row[1] for row in segments_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(lengths) <= 1024 and sum(lengths) > 0.9 * 1024 * len(lengths)
