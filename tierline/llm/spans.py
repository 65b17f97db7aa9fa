"""Join spans found across the cluster back to their source documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.names import to_unique_identifier, unique_column_name
from tierline.llm.arrays import merge_spans
from tierline.llm.parcels import unpack_parcels, pack_parcels, make_records

# ``certain`` distinguishes confirmed duplicates from candidates that still need verification.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4"), ("certain", "?")]
)
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Multiplicative hash of the document id that Spark and NumPy compute identically, without overflow.
_MODULUS = 2_147_483_647
_MULTIPLIER = 1_327_217_885


def pack_span_parcels(num_buckets: int, **fields: np.ndarray | int) -> pa.Table:
    """Pack spans into parcels, hash-partitioned by document id into ``num_buckets`` buckets."""
    spans = make_records(SPAN_DTYPE, **fields)
    return pack_parcels(
        spans["doc_id"] % _MODULUS * _MULTIPLIER % _MODULUS % num_buckets, spans
    )


def meet_documents(
    documents: DataFrame,
    spans: DataFrame,
    num_buckets: int,
    func: Callable[[int, pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup documents and spans, and call ``func(bucket_id, documents, spans)`` per bucket."""
    bucket_col = unique_column_name("home", documents.columns)
    id_hash = F.pmod(F.col("doc_id").cast("long"), _MODULUS) * _MULTIPLIER % _MODULUS

    def process_bucket(key: tuple, table: pa.Table, parcels: pa.Table) -> pa.Table:
        bucket_spans, _ = unpack_parcels(parcels["records"], SPAN_DTYPE)
        return func(
            key[0].as_py(),
            table.drop_columns(bucket_col).sort_by("doc_id"),
            bucket_spans,
        )

    grouped = documents.withColumn(bucket_col, id_hash % num_buckets).groupBy(
        bucket_col
    )
    return grouped.cogroup(spans.groupBy("bucket")).applyInArrow(process_bucket, schema)


def rewrite_documents(
    documents: DataFrame,
    spans: DataFrame,
    num_buckets: int,
    rewrite: Callable[
        [pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray], dict[str, pa.Array]
    ],
    added_ddl: str,
) -> DataFrame:
    """Apply ``rewrite(texts, rows, starts, ends)`` to the documents and their confirmed spans.

    ``rewrite`` returns the new ``text`` and the columns declared in ``added_ddl``. A
    ``removed_spans`` column is appended after them.
    """
    added_schema = StructType.fromDDL(f"{added_ddl}, removed_spans {SPANS_TYPE}")
    documents = documents.drop(*added_schema.names)
    output_cols = [*documents.columns, *added_schema.names]
    # Cogroup can't pass through columns with a dot in their name.
    extra_cols = (name for name in documents.columns if name not in ("doc_id", "text"))
    documents = documents.withColumnsRenamed(
        {name: to_unique_identifier(name) for name in extra_cols}
    )

    def rewrite_bucket(_: int, table: pa.Table, bucket_spans: np.ndarray) -> pa.Table:
        rows, starts, ends = merge_spans_by_row(
            table["doc_id"].to_numpy(), bucket_spans[bucket_spans["certain"]]
        )
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(table) + 1)).astype(np.int32),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        updated_cols = rewrite(table["text"], rows, starts, ends) | {
            "removed_spans": removed_spans
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | updated_cols)

    schema = StructType([*documents.schema, *added_schema])
    return meet_documents(documents, spans, num_buckets, rewrite_bucket, schema).toDF(
        *output_cols
    )


def merge_spans_by_row(
    doc_ids: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans per document; return row indices into the sorted ``doc_ids``, starts and ends."""
    row_offsets = np.searchsorted(doc_ids, spans["doc_id"]) << 32
    starts, ends = merge_spans(row_offsets + spans["start"], row_offsets + spans["end"])
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
