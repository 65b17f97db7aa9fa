"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is recorded as signed ledger entries that add or retract one document and its tokens.
A commit adds these deltas to the previous commit's totals, so no text is ever recounted.

Each commit is a numbered directory holding the batch's entries and the new totals. It is staged
under a hidden name and published with one rename, which must be atomic on the underlying storage.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import to_unique_identifier
from tierline.llm.columns import with_derived_columns
from tierline.llm.corpus import get_task_bytes
from tierline.llm.texts import WORD
from tierline.llm.tokenizing import TextEncoder
from tierline.locations import Location
from tierline.operators.unions import empty_dataframe

WHITE_SPACE_TOKENIZER = "words"

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, encoder: TextEncoder | None = None) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, tokens`` per row, counting words if no encoder.

    Texts are never truncated; null and empty texts have 0 tokens. Other nulls and duplicate rows
    are preserved, extra columns are ignored, and empty input returns no rows.
    """
    df = documents.select("doc_id", "source", "lang", "text")
    if encoder is None:
        word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        counts = df.withColumn("tokens", word_count.cast("long"))
    else:

        def count_batch_tokens(texts: pa.ChunkedArray) -> dict[str, np.ndarray]:
            return {"tokens": encoder.encode(texts).counts()}

        slice_bytes = get_task_bytes(df.sparkSession)
        counts = with_derived_columns(
            df,
            F.make_valid_utf8("text"),
            count_batch_tokens,
            "tokens long",
            slice_bytes,
        )
    version = F.lit(encoder.version if encoder else WHITE_SPACE_TOKENIZER).alias(
        "tokenizer"
    )
    return counts.select("doc_id", "source", "lang", version, "tokens")


class TokenLedger:
    """A ledger of token totals stored in a directory. ``counts`` come from ``count_tokens``.

    Each write takes a batch id and returns whether it was applied. Writes are idempotent: replaying
    a committed batch is a no-op, and a failed write leaves the totals unchanged. Empty batches are
    committed too. A null source or language forms its own group. Rows with duplicate ids are all
    recorded and are retracted together; rows with a null id can't be retracted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def totals(self) -> DataFrame:
        """Return committed ``source, lang, tokenizer, documents, tokens`` for non-empty groups."""
        return self._totals_after(len(self._folder.names()))

    def insert(self, batch_id: str, counts: DataFrame) -> bool:
        """Append counts for new document and tokenizer pairs without reading existing entries."""
        return self.apply(batch_id, added=counts)

    def revise(self, batch_id: str, counts: DataFrame) -> bool:
        """Upsert counts by document and tokenizer, even if the source or language has changed."""
        base_version = len(self._folder.names())
        existing_entries = self._booked(counts.select("doc_id", "tokenizer"))
        return self._commit(batch_id, base_version, counts, existing_entries)

    def delete(self, batch_id: str, documents: DataFrame) -> bool:
        """Retract all entries for each ``doc_id``. Unknown ids are ignored."""
        base_version = len(self._folder.names())
        return self._commit(
            batch_id, base_version, None, self._booked(documents.select("doc_id"))
        )

    def apply(
        self,
        batch_id: str,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> bool:
        """Apply a change feed that includes the old counts. Cost depends only on the feed's size."""
        retractions = None if removed is None else _to_ledger_entries(removed)
        return self._commit(batch_id, len(self._folder.names()), added, retractions)

    def _commit(
        self,
        batch_id: str,
        base_version: int,
        added: DataFrame | None,
        retractions: DataFrame | None,
    ) -> bool:
        """Commit a batch. A write conflict raises ``FileExistsError``; the caller should retry."""
        batch_name = f"batch-{to_unique_identifier(batch_id)}"
        if (self._folder / "[0-9]*" / batch_name).matches_any():
            return False
        entries = (
            empty_dataframe(self._spark, _ENTRIES_SCHEMA)
            if added is None
            else _to_ledger_entries(added)
        )
        if retractions is not None:
            negated = {name: -F.col(name) for name in ("documents", "tokens")}
            entries = entries.unionByName(retractions.withColumns(negated))

        staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
        try:
            entries.write.parquet((staging_dir / batch_name).uri)
            staged_entries = self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
                (staging_dir / batch_name).uri
            )
            combined = self._totals_after(base_version).unionByName(
                staged_entries.drop("doc_id")
            )
            _compute_net_totals(combined, *_GROUP_KEYS).write.parquet(
                (staging_dir / "totals").uri
            )
            staging_dir.move_to(self._commit_folder(base_version + 1))
        finally:
            staging_dir.discard()
        return True

    def _totals_after(self, version: int) -> DataFrame:
        if not version:
            return empty_dataframe(self._spark, _TOTALS_SCHEMA)
        totals_dir = self._commit_folder(version) / "totals"
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(totals_dir.uri)

    def _booked(self, keys: DataFrame) -> DataFrame:
        """Return the net ledger entries matching ``keys``."""
        if not self._folder.names():
            return empty_dataframe(self._spark, _ENTRIES_SCHEMA)
        entries = self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
            (self._folder / "[0-9]*/batch-*").uri
        )
        return _compute_net_totals(
            entries.join(keys.distinct(), keys.columns, "semi"), "doc_id", *_GROUP_KEYS
        )

    def _commit_folder(self, version: int) -> Location:
        return self._folder / f"{version:012d}"


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("doc_id").cast("long"),
        *(F.col(name).cast("string") for name in _GROUP_KEYS),
        F.lit(1).cast("long").alias("documents"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
    )


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("documents", "tokens"))
    return entries.groupBy(*keys).agg(*sums).filter("documents != 0 OR tokens != 0")
