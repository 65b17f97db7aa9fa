from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents
from tierline.llm import queries
from tierline.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)

TRAINING_ROWS = [
    (1, "The children were walking through the thick weather.", "en"),
    (2, "Nothing is worth thinking about, the thing is.", "en"),
    (3, "Die Schüler schreiben schöne Geschichten über Zeitungen.", "de"),
    (3, "Die Schüler schreiben schöne Geschichten über Zeitungen.", "de"),
    (4, None, "fr"),
    (5, "unlabelled words", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(documents(spark, TRAINING_ROWS))


def make_model(*rows: tuple) -> LanguageModel:
    columns = ["lang", "gram_length", "feature", "log_frequency"]
    return LanguageModel(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def test_prediction_backs_off_from_words_to_shorter_ngrams():
    model = make_model(
        ("by_word", 0, "abc", -1.0),
        ("by_four", 4, " abc", -1.0),
        ("by_three", 3, " ab", -1.0),
        ("by_two", 2, "a ", -1.0),
        ("by_one", 1, "a", -1.0),
    )
    predictions = model.predict(
        pa.chunked_array([["ABC!", "abcd", "abd"], ["za", "zaz", "zzz"]])
    )
    expected = ["by_word", "by_four", "by_three", "by_two", "by_one", "by_four"]
    assert predictions["lang_pred"].to_pylist() == expected
    assert predictions["score"] == pytest.approx([4 / 8] * 5 + [1 / 5])


def test_handles_unseen_words_edge_case_texts_and_column_collisions(spark, model):
    long_text = "the thing " * 50_000 + "die Schüler " * 150_000
    expected = [
        ("thinner withering", "en"),
        ("Schreibungen", "de"),
        ("Schreibungen", "de"),
        (long_text, "de"),
        ("12 + 34 \u0301", "und"),
        ("", "und"),
        (None, "und"),
    ]
    input_df = documents(spark, [(None, text) for text, _ in expected]).withColumn(
        "score", F.lit("x")
    )
    predictions_df = identify_languages(input_df, model)
    assert model.languages == ["de", "en"]
    assert_same_rows(predictions_df.select("text", "lang_pred"), expected)
    assert all(
        (row.score > 0.5) == (row.lang_pred != "und")
        for row in predictions_df.collect()
    )


def test_model_respects_max_features(spark):
    small_model = train_language_model(documents(spark, TRAINING_ROWS), max_features=30)
    assert 0 < sum(len(features) for features, _ in small_model._gains.values()) <= 30


def test_empty_input_yields_empty_model_and_no_predictions(spark, model):
    assert identify_languages(documents(spark, {}), model).isEmpty()
    empty_model = train_language_model(documents(spark, {}))
    predictions_df = identify_languages(documents(spark, {1: "words"}), empty_model)
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_documents(spark, larger_folder):
    labels_df = spark.read.parquet(f"{larger_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, larger_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count()
    assert math.isclose(len(held_out) / len(rows), 0.25, abs_tol=0.05)
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)
