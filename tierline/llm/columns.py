"""Derive columns from a text column with an Arrow UDF, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.functions.names import unique_column_name
from tierline.llm.corpus import limit_arrow_batch_size
from tierline.llm.texts import SLICE_BYTES, rebatch_by_bytes


def with_derived_columns(
    df: DataFrame,
    text_col: Column | str,
    derive: Callable[[pa.ChunkedArray], Mapping[str, np.ndarray | pa.Array]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``. Only the text is sent to Python."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def derive_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            (pa.record_batch({"text": chunk}) for chunk in texts), slice_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                derive(batch["text"]), arrow_schema
            ).to_struct_array()

    struct_col = unique_column_name("derived", df.columns + schema.names)
    fields = {name: F.col(struct_col)[name] for name in schema.names}
    # Wrap the UDF in explode so the optimizer doesn't re-evaluate it for each filter on its result.
    result = F.explode(F.array(derive_udf(text_col)))
    return (
        limit_arrow_batch_size(df)
        .withColumn(struct_col, result)
        .withColumns(fields)
        .drop(struct_col)
    )
