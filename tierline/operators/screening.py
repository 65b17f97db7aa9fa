"""Bloom filtering to exclude most non-matching rows from a join before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType

from tierline.functions.names import column, unique_column_name
from tierline.operators.skew import max_broadcast_rows

_KEYS_PER_WORD = 4


def screen(
    df: DataFrame,
    keys: Sequence[Column],
    lookup: DataFrame,
    lookup_rows: int,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, which is null only if a row's keys are definitely not in ``lookup``.

    The lookup is broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled. False
    positives increase as the filter fills up, so an exact join of the flagged rows must follow.
    Use an outer join for that, because Spark pushes a semi or anti join down below this step.
    """
    types = _hash_input_types(lookup)
    if types != _hash_input_types(df.select(*keys)):
        return df.withColumn(flag_col, F.lit(True))
    word_count = max(
        1, min(lookup_rows // _KEYS_PER_WORD, max_broadcast_rows(df.sparkSession))
    )

    def get_word_and_mask(values: Sequence[Column]) -> tuple[Column, Column]:
        hashed = F.xxhash64(*(value.cast(dtype) for value, dtype in zip(values, types)))
        positions = (F.shiftright(hashed, shift).bitwiseAND(63) for shift in (0, 6, 12))
        one = F.lit(1).cast("long")
        a, b, c = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return F.pmod(F.shiftright(hashed, 18), word_count), a.bitwiseOR(b).bitwiseOR(c)

    word_col, bits_col = (
        unique_column_name(name, [*df.columns, flag_col]) for name in ("word", "bits")
    )
    entries = lookup.select(
        *get_word_and_mask([column(name) for name in lookup.columns])
    )
    bloom = (
        entries.toDF(word_col, bits_col)
        .groupBy(word_col)
        .agg(F.bit_or(bits_col).alias(bits_col))
    )
    probe_word, probe_mask = get_word_and_mask(keys)
    joined = df.join(F.broadcast(bloom), probe_word == F.col(word_col), "left")
    might_contain = F.col(bits_col).bitwiseAND(probe_mask) == probe_mask
    return joined.withColumn(flag_col, F.when(might_contain, True)).drop(
        word_col, bits_col
    )


def _hash_input_types(keys: DataFrame) -> list[DataType]:
    """Return key types with integers widened to long, because hashes depend on the type."""
    types = (field.dataType for field in keys.schema)
    return [LongType() if isinstance(dtype, IntegralType) else dtype for dtype in types]
