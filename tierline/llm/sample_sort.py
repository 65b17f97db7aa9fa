"""Distributed sample sort that returns a result for each key to the block it came from.

Keys are deduplicated within each block before the shuffle, so hot keys don't skew any task. They
are shuffled without positions: results come back in key order, along with an inverse index that
maps the block's positions to its distinct keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierline.llm.arrays import dense_ranks, min_in_group, pack_ints, unpack_ints
from tierline.llm.corpus import bucket_count
from tierline.llm.parcels import PARCEL_SCHEMA, unpack_parcels, pack_parcels

Block = dict[str, Any]

# Together these cap the sample used to choose range bounds. Past the cap, ranges get larger.
MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 24

# Sort memory overhead per key, excluding the key itself.
_WORKING_BYTES = 16


class SortOrder(Protocol):
    """Defines ``width``-byte sort keys for selected positions in a block, and their ordering."""

    @property
    def width(self) -> int: ...

    def positions(self, block: Block) -> np.ndarray: ...

    def keys(self, block: Block, positions: np.ndarray) -> np.ndarray: ...

    def ranks(self, keys: np.ndarray) -> np.ndarray: ...


class RangeResults(NamedTuple):
    """The block-local key index, range id and result value for each position in a block."""

    positions: np.ndarray
    keys: np.ndarray
    ranges: np.ndarray
    values: np.ndarray

    @property
    def first_in_block(self) -> np.ndarray:
        return self.positions == min_in_group(self.keys, self.positions)


def sort_and_answer(
    blocks: DataFrame,
    order: SortOrder,
    max_keys: float,
    range_func: Callable[[np.ndarray], np.ndarray],
    block_func: Callable[[pa.Table, RangeResults], pa.Table],
    schema: StructType | str,
    drop_cols: Iterable[str] = (),
) -> DataFrame:
    """Range-partition the keys, then apply ``block_func`` to each block and its keys' results.

    ``blocks`` must be materialized, with each row identified by its ``block`` column.
    ``range_func`` returns a 32-bit value for each key in one range. ``max_keys`` is an upper bound
    on the key count. ``drop_cols`` can be used to build keys, but are dropped before the blocks
    are shuffled for the cogroup with the results.
    """
    splitters = _sample_range_bounds(blocks, order, max_keys)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys = order.keys(block, order.positions(block))
            ranks, bounds = np.split(
                order.ranks(np.concatenate([keys, splitters])), [len(keys)]
            )
            first_idx = np.full(len(keys) + len(splitters), len(keys))
            np.minimum.at(first_idx, ranks, np.arange(len(keys)))
            has_key = first_idx < len(keys)
            range_ids = np.searchsorted(bounds, np.flatnonzero(has_key))
            distinct_idx = first_idx[has_key]
            yield from pack_parcels(
                range_ids, keys.take(distinct_idx, 0), sender=block["block"]
            ).to_batches()
            yield _make_passthrough_parcel(
                block["block"], len(splitters) + 1, (np.cumsum(has_key) - 1)[ranks]
            )

    def process_range(key: tuple, parcels: pa.Table) -> pa.Table:
        passthrough = parcels.filter(pc.field("sender") < 0)
        parcels = parcels.filter(pc.field("sender") >= 0)
        keys, counts = unpack_parcels(
            parcels["records"], np.dtype((np.uint8, (order.width,)))
        )
        block_ids = np.repeat(parcels["sender"].to_numpy(), counts)
        results = pack_parcels(
            block_ids, range_func(keys).astype(np.uint32), sender=key[0].as_py()
        )
        rerouted = passthrough.set_column(
            0, "bucket", pc.bit_wise_not(passthrough["sender"])
        )
        return pa.concat_tables([results, rerouted.cast(results.schema)])

    def process_block(row: pa.Table, results: pa.Table) -> pa.Table:
        results = results.sort_by("sender")
        key_idx = unpack_ints(results["records"][0].as_py())
        results = results[1:]
        values, counts = unpack_parcels(results["records"], np.uint32)
        range_ids = np.repeat(results["sender"].to_numpy(), counts)
        positions = order.positions(row.to_pylist()[0])
        return block_func(
            row, RangeResults(positions, key_idx, range_ids[key_idx], values[key_idx])
        )

    results = (
        blocks.mapInArrow(partition_keys, PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(process_range, PARCEL_SCHEMA)
    )
    grouped_blocks = blocks.drop(*drop_cols).groupBy("block")
    return grouped_blocks.cogroup(results.groupBy("bucket")).applyInArrow(
        process_block, schema
    )


def _make_passthrough_parcel(
    block_id: int, num_ranges: int, key_idx: np.ndarray
) -> pa.RecordBatch:
    """Build a parcel that any range returns as is, flagged by a negative sender (``~block_id``)."""
    routing = {"bucket": [block_id % num_ranges], "sender": [~block_id]}
    return pa.record_batch(routing | {"records": [pack_ints(key_idx)], "texts": [b""]})


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def byte_ranks(keys: np.ndarray) -> np.ndarray:
    """Dense-rank byte rows. Each pass sorts on as many bytes as fit in 64 bits with the rank."""
    count, width = keys.shape
    padded = np.concatenate([keys.ravel(), np.zeros(width + 8, np.uint8)])
    ranks, offset = np.zeros(count, np.int64), 0
    while offset < width:
        step = min((64 - int(ranks.max(initial=0)).bit_length()) // 8, width - offset)
        digits = np.ndarray(count, ">u8", padded, offset, (width,)) >> np.uint64(
            64 - 8 * step
        )
        ranks = dense_ranks(ranks.view(np.uint64) << np.uint64(8 * step) | digits)
        offset += step
    return ranks


def _sample_range_bounds(
    blocks: DataFrame, order: SortOrder, max_keys: float
) -> np.ndarray:
    """Sample the keys and return the sorted range partition boundaries."""
    total_bytes = max_keys * (order.width + _WORKING_BYTES)
    num_ranges = min(bucket_count(blocks.sparkSession, total_bytes), MAX_RANGES)
    if num_ranges == 1:
        return np.zeros((0, order.width), np.uint8)
    fraction = num_ranges * _SAMPLES_PER_RANGE / max_keys

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            positions = order.positions(block)
            is_sampled = (
                np.random.default_rng(block["block"]).random(len(positions)) < fraction
            )
            yield pa.record_batch(
                {"keys": [order.keys(block, positions[is_sampled]).tobytes()]}
            )

    key_bytes = (
        blocks.mapInArrow(sample_keys, "keys binary")
        .filter("length(keys) > 0")
        .toArrow()["keys"]
    )
    sample = np.frombuffer(b"".join(key_bytes.to_pylist()), np.uint8).reshape(
        -1, order.width
    )
    return sample[
        np.argsort(order.ranks(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]
