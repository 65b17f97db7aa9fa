"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.frames import frame
from tests.settings import LARGE_DATA_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Simulate a large corpus by splitting a few kilobytes across many buckets, blocks and ranges.
SMALL_TASK_CONF = {**LARGE_DATA_CONF, "spark.tierline.taskBytes": "32768"}

TextsById = Mapping[int, str | None]


def documents(spark: SparkSession, texts: TextsById | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from an id-to-text mapping or ``(doc_id, text[, lang[, source]])`` rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    padded = ((*row, None, None)[:4] for row in rows)
    return frame(
        spark, DOCUMENT_SCHEMA, ((*row, row[1] and len(row[1]) or 0) for row in padded)
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}{rng.choice('aé漢🙂')}" for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1_000)}"
    return " ".join(words)


def make_repetitive_texts() -> dict[int, str | None]:
    """Generate a corpus of duplicates, near-duplicates, boilerplate, periodic text and edge cases.

    Document ids are not in sorted order.
    """
    article, footer = prose(1, 90), prose(2, 14)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        article,
        article,
        article.replace(" ", "\n \x0b"),
        footer,
    ]
    texts += [apply_random_edits(article, seed, seed % 4) for seed in range(12)]
    texts += [
        f"{prose(seed, 8, 3)} {footer} {prose(-seed, 9, 3)}" for seed in range(10, 70)
    ]
    texts += [
        "a " * 300,
        "a " * 120 + "b " + "a " * 70,
        "a" * 700,
        "é" * 150 + "è" * 150,
    ]
    texts += ["x\u00a0y\x00z " * 40, prose(3, 700) + article[200:600] + prose(4, 50)]
    doc_ids = random.Random(0).sample(range(-50, 200), len(texts) - 2) + [
        2**62,
        -(2**63),
    ]
    return dict(zip(doc_ids, texts))


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def mask_to_spans(mask: Iterable[bool]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for index, is_set in enumerate(mask):
        if is_set and spans and spans[-1]["end"] == index:
            spans[-1]["end"] += 1
        elif is_set:
            spans.append({"start": index, "end": index + 1})
    return spans
