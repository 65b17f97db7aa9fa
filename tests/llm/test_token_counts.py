from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import frame
from tests.llm.corpora import documents, prose
from tierline.llm.token_counts import TokenLedger, count_tokens

TOKEN_COUNT_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_counts_words_and_tokens_without_truncation(spark, encoder, plain_ids):
    texts = [None, "", "two\twords", "two\twords", prose(1, 60_000)]
    input_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "tokens", F.lit("own")
    )
    word_counts = count_tokens(input_df).select("tokenizer", "tokens")
    assert_same_rows(word_counts, [("words", count) for count in (0, 0, 2, 2, 60_000)])
    token_counts = count_tokens(input_df, encoder).select("tokenizer", "tokens")
    assert_same_rows(
        token_counts, [(encoder.version, len(plain_ids(text))) for text in texts]
    )
    assert count_tokens(documents(spark, {}), encoder).isEmpty()


def test_totals_reflect_inserts_upserts_and_deletes(spark, ledger):
    rows = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 5),
        (3, None, None, "v1", 7),
    ]
    ledger.insert(
        "a",
        frame(
            spark, TOKEN_COUNT_SCHEMA, [*rows, rows[2], (None, "web", "en", "v1", None)]
        ),
    )
    ledger.insert(
        "b",
        frame(
            spark,
            TOKEN_COUNT_SCHEMA,
            [(1, "web", "en", "v2", 8), (2, "web", "en", "v2", 4)],
        ),
    )
    ledger.revise(
        "c",
        frame(
            spark,
            TOKEN_COUNT_SCHEMA,
            [(1, "web", "de", "v1", 3), (9, "new", "en", "v1", 1)],
        ),
    )
    assert_same_rows(
        ledger.totals(),
        [
            ("web", "en", "v1", 2, 5),
            ("web", "de", "v1", 1, 3),
            ("new", "en", "v1", 1, 1),
            ("web", "en", "v2", 2, 12),
            (None, None, "v1", 2, 14),
        ],
    )
    ids_to_delete = frame(spark, "doc_id long", [(1,), (1,), (3,), (77,), (None,)])
    ledger.delete("d", ids_to_delete)
    ledger.delete("deleted twice", ids_to_delete)
    expected = [
        ("web", "en", "v1", 2, 5),
        ("new", "en", "v1", 1, 1),
        ("web", "en", "v2", 1, 4),
    ]
    assert_same_rows(ledger.totals(), expected)


def test_batches_are_idempotent_across_restarts(spark, ledger, tmp_path):
    old_df, new_df = (
        frame(spark, TOKEN_COUNT_SCHEMA, [(1, "web", "en", "v1", tokens)])
        for tokens in (10, 4)
    )
    assert ledger.insert("day/1*", old_df) and ledger.apply(
        "day/2", added=new_df, removed=old_df
    )
    restarted = TokenLedger(spark, str(tmp_path / "ledger"))
    assert not restarted.insert("day/1*", old_df)
    assert not restarted.apply("day/2", added=new_df, removed=old_df)
    assert_same_rows(restarted.totals(), [("web", "en", "v1", 1, 4)])


def test_failed_batch_commits_nothing_and_can_be_retried(spark, ledger):
    counts = frame(spark, TOKEN_COUNT_SCHEMA, [(1, "web", "en", "v1", 10)])
    with pytest.raises(PySparkException, match="lost"):
        ledger.insert(
            "a", counts.withColumn("tokens", F.raise_error("lost").cast("long"))
        )
    assert ledger.totals().isEmpty()
    assert ledger.insert("a", counts)
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])


def test_rejects_commit_from_stale_writer(spark, ledger):
    counts = frame(spark, TOKEN_COUNT_SCHEMA, [(1, "web", "en", "v1", 10)])
    ledger.insert("first", counts)
    with pytest.raises(FileExistsError):
        ledger._commit("started before the first", 0, counts, None)
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])


def test_empty_batch_is_committed(spark, ledger):
    assert ledger.revise("empty", frame(spark, TOKEN_COUNT_SCHEMA, []))
    assert not ledger.revise(
        "empty", frame(spark, TOKEN_COUNT_SCHEMA, [(1, "web", "en", "v1", 10)])
    )
    assert ledger.totals().isEmpty()
