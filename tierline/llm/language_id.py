"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known 4-grams, backing off to 3-grams and so on
down to unigrams. A language that lacks a known word or n-gram gets a floor score below every
frequency in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm import arrays
from tierline.llm.columns import with_derived_columns
from tierline.llm.corpus import freeing_shuffles, limit_arrow_batch_size, get_task_bytes
from tierline.llm.texts import TextBuffer, rebatch_by_bytes
from tierline.staging import materialize, materialize_and_aggregate, release

UNDETERMINED = "und"

# N-gram lengths in backoff order. 0 denotes whole words.
_WHOLE_WORDS = 0
_GRAM_LENGTHS = (_WHOLE_WORDS, 4, 3, 2, 1)

_COUNTS = "lang string, gram_length long, feature string, count long"
_MAX_WORD_LENGTH = 40
_UNSEEN_LOG_PENALTY = np.log(4)
_BATCHES_PER_COUNT = 10

_Evidence = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def train_language_model(
    documents: DataFrame, max_features: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting the words and n-grams in ``text`` for each ``lang``.

    Words are lowercased sequences of Unicode letters and marks. Duplicate rows are all counted,
    and rows with a null text or language are ignored. The model keeps the most frequent features,
    splitting ``max_features`` evenly across languages and n-gram lengths. Tied features are all
    dropped if they would exceed that limit. Empty input produces a model with no languages.
    """
    spark = documents.sparkSession
    slice_bytes = get_task_bytes(documents.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, slice_bytes):
            for lang in batch["lang"].unique():
                tokens = _TokenizedTexts.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts = np.bincount(tokens.numbers)[tokens.token_of_word]
                yield from _sum_batch_counts(
                    pa.repeat(lang, len(counts)), _WHOLE_WORDS, tokens.words, counts
                )

    text = F.make_valid_utf8("text").alias("text")
    labelled = limit_arrow_batch_size(documents).select("lang", text).dropna()
    with freeing_shuffles(spark):
        word_counts, num_languages = materialize_and_aggregate(
            _sum_feature_counts(labelled.mapInArrow(count_words, _COUNTS)),
            F.size(F.collect_set("lang")),
        )
        ngram_counts = materialize(
            _sum_feature_counts(word_counts.mapInArrow(_count_ngrams, _COUNTS))
        )
    limit_per_group = max_features // (len(_GRAM_LENGTHS) * max(num_languages, 1))
    model = LanguageModel(
        _select_top_features(word_counts.union(ngram_counts), limit_per_group).toArrow()
    )
    release(word_counts, ngram_counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns ``lang_pred`` and ``score`` (from 0 to 1).

    Only ``text`` is used, without truncation. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties are broken by language name. Rows
    are scored independently and duplicates are preserved. Empty input produces empty output.
    """
    text = F.make_valid_utf8("text")
    schema_ddl = "lang_pred string, score double"
    return with_derived_columns(
        documents,
        text,
        model.predict,
        schema_ddl,
        get_task_bytes(documents.sparkSession),
    )


class LanguageModel:
    """Language classifier built from a table of ``lang, gram_length, feature, log_frequency``."""

    def __init__(self, frequencies: pa.Table) -> None:
        self.languages: list[str] = sorted(frequencies["lang"].unique().to_pylist())
        self._features: dict[int, pa.Array] = {}
        self._gains: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]] = {}
        for length in _GRAM_LENGTHS:
            table = frequencies.filter(pc.field("gram_length") == length)
            features = table["feature"].combine_chunks().dictionary_encode()
            log_freqs = table["log_frequency"].to_numpy()
            scores = log_freqs - log_freqs.min(initial=0) + _UNSEEN_LOG_PENALTY
            self._features[length] = features.dictionary
            for lang in self.languages:
                mask = pc.equal(table["lang"], lang).to_numpy()
                self._gains[length, lang] = (
                    features.indices.to_numpy()[mask],
                    scores[mask],
                )

    def predict(self, texts: pa.ChunkedArray) -> dict[str, np.ndarray | pa.Array]:
        """Return the most likely language for each text and its softmax probability."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        can_predict = has_letter.to_numpy() & bool(self.languages)
        log_likelihoods = self._log_likelihoods(_TokenizedTexts.of(texts))
        sum_exp = np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)
        lang_ids = np.where(
            can_predict, log_likelihoods.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(lang_ids),
            "score": np.where(can_predict, 1 / sum_exp, 0.0),
        }

    def _log_likelihoods(self, tokens: _TokenizedTexts) -> np.ndarray:
        """Return log-likelihoods of shape (languages, texts), relative to the floor score."""
        matches = list(self._evidence(tokens))
        text_ids = arrays.segment_ids(tokens.per_text)
        log_likelihoods = np.zeros((max(len(self.languages), 1), len(tokens.per_text)))
        for lang_id, lang in enumerate(self.languages):
            token_scores = np.zeros(tokens.distinct)
            for length, token_ids, feature_ids, weights in matches:
                scores = np.zeros(len(self._features[length]))
                np.put(scores, *self._gains[length, lang])
                token_scores += np.bincount(
                    token_ids, scores[feature_ids] * weights, tokens.distinct
                )
            occurrence_scores = token_scores[tokens.numbers]
            log_likelihoods[lang_id] = np.bincount(
                text_ids, occurrence_scores, len(tokens.per_text)
            )
        return log_likelihoods

    def _evidence(self, tokens: _TokenizedTexts) -> Iterator[_Evidence]:
        """Yield the n-gram length, token ids, feature ids and weights for each backoff step."""
        unmatched = np.arange(len(tokens.words))
        for length in _GRAM_LENGTHS:
            word_ids, features = _features(tokens.words.take(unmatched), length)
            feature_ids = (
                pc.index_in(features, self._features[length]).fill_null(-1).to_numpy()
            )
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            hits = np.bincount(word_ids, minlength=len(unmatched))
            yield length, tokens.token_of_word[
                unmatched[word_ids]
            ], feature_ids, 1 / hits[word_ids]
            unmatched = unmatched[hits == 0]


@dataclass(frozen=True)
class _TokenizedTexts:
    """Whitespace-tokenized texts. Only distinct tokens are split further into ``words``."""

    per_text: np.ndarray
    numbers: np.ndarray
    distinct: int
    words: pa.Array
    token_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.combine_chunks().fill_null(""))
        tokens = token_lists.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\p{L}\p{M}]+"
        )
        is_word = pc.not_equal(parts.flatten(), "")
        return cls(
            per_text=token_lists.value_lengths().to_numpy(),
            numbers=tokens.indices.to_numpy(),
            distinct=len(tokens.dictionary),
            words=parts.flatten().filter(is_word),
            token_of_word=parts.value_parent_indices().filter(is_word).to_numpy(),
        )


def _features(words: pa.Array, length: int) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and the corresponding n-grams. Spaces mark word boundaries."""
    if length == _WHOLE_WORDS or not len(words):
        return np.arange(len(words)), words
    padded = TextBuffer.of(
        pc.binary_join_element_wise(" ", words, " ", "") if length > 1 else words
    )
    char_offsets = np.append(
        np.flatnonzero(~padded.is_continuation()), len(padded.data)
    )
    char_to_word = arrays.segment_ids(
        np.diff(np.searchsorted(char_offsets, padded.offsets))
    )
    word_ids, ngrams = [], []
    # N-grams taken at a stride of n are contiguous, so they can share one buffer.
    for start in range(length):
        windows = TextBuffer(padded.data, char_offsets[start::length])
        start_word_ids = char_to_word[start::length][: len(windows)]
        in_one_word = start_word_ids == char_to_word[start + length - 1 :: length]
        word_ids.append(start_word_ids[in_one_word])
        ngrams.append(windows.to_arrow().filter(in_one_word))
    return np.concatenate(word_ids), pa.concat_arrays(ngrams).view(pa.string())


def _count_ngrams(word_counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batches in batched(word_counts, _BATCHES_PER_COUNT):
        batch = pa.concat_batches(batches)
        for length in _GRAM_LENGTHS[1:]:
            word_ids, ngrams = _features(batch["feature"], length)
            yield from _sum_batch_counts(
                batch["lang"].take(word_ids),
                length,
                ngrams,
                batch["count"].take(word_ids),
            )


def _sum_batch_counts(
    langs: pa.Array, length: int, features: pa.Array, counts: np.ndarray | pa.Array
) -> list[pa.RecordBatch]:
    table = pa.table({"lang": langs, "feature": features, "count": counts})
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    lengths = np.full(len(sums), length)
    columns = [sums["lang"], lengths, sums["feature"], sums["count_sum"]]
    return pa.table(columns, ["lang", "gram_length", "feature", "count"]).to_batches()


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram_length", "feature").agg(
        F.sum("count").alias("count")
    )


def _select_top_features(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent features per language and n-gram length.

    Cutoffs come from a histogram of the counts, which avoids sorting the features.
    """
    group_cols = ["lang", "gram_length"]
    histogram = counts.groupBy(*group_cols, "count").agg(F.count("*").alias("features"))
    running_total = F.sum("features").over(
        Window.partitionBy(*group_cols).orderBy(F.desc("count"))
    )
    cutoffs = (
        histogram.withColumn("fits", running_total <= limit)
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(F.col("fits"), F.col("count"))).alias("least"),
            F.sum(F.col("count") * F.col("features")).alias("total"),
        )
    )
    eligible = counts.filter(F.length("feature") <= _MAX_WORD_LENGTH)
    # Safe to broadcast: each non-null cutoff covers at least one feature of the size-limited model.
    top_features = eligible.join(F.broadcast(cutoffs.dropna()), group_cols).filter(
        "count >= least"
    )
    log_frequency = F.log(F.col("count") / F.col("total")).alias("log_frequency")
    return top_features.select(*group_cols, "feature", log_frequency)
