"""Distributed suffix sorting over many texts, using the difference cover {1, 2} mod 3 (DC3).

1. Sort the symbol triples at positions 1 and 2 modulo 3 and name each one by its rank.
2. Recursively sort the suffixes of the string of names, which is two thirds as long.
3. Merge the remaining suffixes with the sample by comparing a few symbols and one rank. This works
   because any two suffixes both reach sampled positions at a common offset of at most two.
4. Suffixes with a common prefix are then adjacent.

Only the first ``depth`` symbols of a suffix are compared. Each level needs a third of the previous
level's depth, which bounds the recursion. Each level's string is stored in the same blocks as the
texts; every naming step and every merge is one global sort over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.llm import arrays
from tierline.llm.parcels import PARCEL_SCHEMA
from tierline.llm.sample_sort import (
    RangeResults,
    Block,
    SortOrder,
    byte_ranks,
    iter_rows,
    sort_and_answer,
)
from tierline.llm.spans import pack_span_parcels
from tierline.staging import materialize, materialize_and_aggregate, release

# ``text`` holds concatenated document segments, ordered by document id and start offset.
BLOCK_SCHEMA = "block long, doc_ids array<long>, starts array<long>, lengths array<long>, text binary"
# Optional block columns: the sorted, disjoint spans of ``text`` whose suffixes should be sorted.
TARGET_SPANS_SCHEMA = "wanted_starts array<long>, wanted_ends array<long>"

# Up to this many possible triples, each is encoded directly as a symbol, with no naming sort.
_MAX_UNSORTED_ALPHABET = 1 << 32
# Up to this depth, sort suffixes directly. Recursing would shuffle more symbols per suffix: six to
# eight in the merge, two to name the triples, and two thirds of the sample's depth to rank them.
_MAX_DIRECT_DEPTH = 10
_ID_BYTES, _START_BYTES = 8, 4


class SuffixSorter:
    """Single-use sorter that orders suffixes by their first ``depth`` bytes.

    Suffixes with fewer than ``depth`` bytes left in their segment are skipped. If the blocks define
    target spans, only suffixes starting in those spans are included.
    """

    def __init__(self, blocks: DataFrame, depth: int) -> None:
        self._blocks, total_bytes = materialize_and_aggregate(
            blocks, F.sum(F.octet_length("text"))
        )
        self._size, self._depth = total_bytes or 0, depth
        self._bytes = _SymbolString(
            lambda block: np.frombuffer(block["text"], np.uint8), 256, level=0
        )

    def ranks(self) -> DataFrame:
        """Return ``doc_id, start, rank``. Ranks are not dense, and equal prefixes share a rank."""
        suffix_ranks = self._rank_suffixes(self._bytes, self._depth)
        depth = self._depth

        def explode_ranks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                positions = _required_suffixes(block, 0, depth)
                columns = [
                    *_locate_in_documents(block, positions),
                    suffix_ranks.symbols(block)[positions],
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "rank"])

        return self._blocks.mapInArrow(
            explode_ranks, "doc_id long, start long, rank long"
        )

    def repeated_spans(self, num_doc_buckets: int) -> DataFrame:
        """Return materialized span parcels covering every prefix shared with an earlier suffix."""
        order = _OrderWithOrigins(self._suffix_order(self._bytes, self._depth))
        depth = self._depth

        def build_spans(row: pa.Table, results: RangeResults) -> pa.Table:
            repeat_positions = results.positions[
                (results.values > 0) | ~results.first_in_block
            ]
            doc_ids, starts = _locate_in_documents(row.to_pylist()[0], repeat_positions)
            run_starts, run_lengths = arrays.runs(
                doc_ids, starts - np.arange(len(starts))
            )
            doc_ids = doc_ids[run_starts]
            starts = starts[run_starts]
            ends = starts + run_lengths + depth - 1
            return pack_span_parcels(
                num_doc_buckets, doc_id=doc_ids, start=starts, end=ends, certain=True
            )

        blocks = self._blocks
        drop_cols = ["text", "ranks", "widest"]
        spans = materialize(
            sort_and_answer(
                blocks,
                order,
                self._size,
                order.repeats,
                build_spans,
                PARCEL_SCHEMA,
                drop_cols,
            )
        )
        release(blocks)
        return spans

    def _suffix_order(self, string: _SymbolString, depth: int) -> SortOrder:
        if depth <= _MAX_DIRECT_DEPTH:
            return _PrefixOrder(string, depth)
        sample_depth = (depth - 2) // 3
        sample_ranks = self._rank_suffixes(self._name_triples(string), sample_depth)
        return _MergeOrder(string, sample_ranks, depth, 3 * sample_depth)

    def _name_triples(self, string: _SymbolString) -> _SymbolString:
        if string.alphabet**3 <= _MAX_UNSORTED_ALPHABET:
            return string.triples_as_symbols()
        level = string.level + 1
        return self._sort(_SampledTripleOrder(string), level, f"names_{level}")

    def _rank_suffixes(self, string: _SymbolString, depth: int) -> _SymbolString:
        return self._sort(self._suffix_order(string, depth), string.level, "ranks")

    def _sort(self, order: SortOrder, level: int, rank_col: str) -> _SymbolString:
        """Rank a level's positions, storing each rank as a range id and a rank within the range."""
        drop_cols = {rank_col, "widest", f"names_{level}"}
        base_schema = StructType(
            [field for field in self._blocks.schema if field.name not in drop_cols]
        )

        def append_ranks(row: pa.Table, results: RangeResults) -> pa.Table:
            ranks = np.zeros(
                len(_remaining_symbols(row.to_pylist()[0], level)), np.int64
            )
            ranks[results.positions] = results.ranges << 32 | results.values
            row = row.select(base_schema.names).append_column(
                rank_col, [[arrays.pack_ints(ranks)]]
            )
            maxima = [
                int(results.ranges.max(initial=0)),
                int(results.values.max(initial=0)),
            ]
            return row.append_column("widest", [[maxima]])

        schema = StructType(
            [
                *base_schema,
                *StructType.fromDDL(f"{rank_col} binary, widest array<long>"),
            ]
        )
        input_blocks = self._blocks
        max_keys = self._size * (2 / 3) ** level
        self._blocks, maxima = materialize_and_aggregate(
            sort_and_answer(
                input_blocks,
                order,
                max_keys,
                order.ranks,
                append_ranks,
                schema,
                drop_cols,
            ),
            F.array(F.max(F.col("widest")[0]), F.max(F.col("widest")[1])),
        )
        release(input_blocks)
        num_ranges, stride = (1 + (maximum or 0) for maximum in maxima)

        def decode_ranks(block: Block) -> np.ndarray:
            ranks = arrays.unpack_ints(block[rank_col])
            return (ranks >> 32) * stride + (ranks & 0xFFFFFFFF)

        return _SymbolString(decode_ranks, num_ranges * stride, level)


@dataclass(frozen=True)
class _SymbolString:
    """The string at one recursion level: an integer in ``[0, alphabet)`` for each position."""

    symbols: Callable[[Block], np.ndarray]
    alphabet: int
    level: int

    @property
    def width(self) -> int:
        return max(1, ((self.alphabet - 1).bit_length() + 7) // 8)

    def triples_as_symbols(self) -> _SymbolString:
        def encode_triples(block: Block) -> np.ndarray:
            padded = np.append(self.symbols(block), [0, 0])
            return _take_sample_positions(
                (padded[:-2] * self.alphabet + padded[1:-1]) * self.alphabet
                + padded[2:]
            )

        return _SymbolString(encode_triples, self.alphabet**3, self.level + 1)

    def spelled(
        self, block: Block, *slices: tuple[np.ndarray, int]
    ) -> list[np.ndarray]:
        """For each ``(starts, length)``, encode the ``length`` symbols at every start as bytes."""
        symbol_bytes = _to_sortable_bytes(self.symbols(block), self.width)
        encoded = []
        for starts, length in slices:
            size = length * self.width
            count = max(len(symbol_bytes) - length + 1, 0)
            windows = np.ndarray(count, f"V{size}", symbol_bytes, strides=(self.width,))
            encoded.append(windows[starts].view(np.uint8).reshape(-1, size))
        return encoded


@dataclass(frozen=True)
class _PrefixOrder:
    """Orders suffixes by their first ``depth`` symbols."""

    string: _SymbolString
    depth: int

    @property
    def width(self) -> int:
        return self.depth * self.string.width

    def positions(self, block: Block) -> np.ndarray:
        return _required_suffixes(block, self.string.level, self.depth)

    def keys(self, block: Block, positions: np.ndarray) -> np.ndarray:
        return self.string.spelled(block, (positions, self.depth))[0]

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        return byte_ranks(keys)


@dataclass(frozen=True)
class _SampledTripleOrder(_PrefixOrder):
    """Orders the sampled triples, indexed by their positions in the next level's string."""

    depth: int = 3

    def positions(self, block: Block) -> np.ndarray:
        return np.flatnonzero(_remaining_symbols(block, self.string.level + 1))

    def keys(self, block: Block, positions: np.ndarray) -> np.ndarray:
        sample = _take_sample_positions(
            np.arange(len(_remaining_symbols(block, self.string.level)))
        )
        return self.string.spelled(block, (sample[positions], self.depth))[0]


@dataclass(frozen=True)
class _MergeOrder:
    """Orders all suffixes, given the sampled suffixes' ranks by their first ``ranked`` symbols.

    A key contains the position modulo 3, the first two symbols, the symbols from ``ranked`` to
    ``depth``, and the ranks at the next positions that are 1 and 2 modulo 3.
    """

    string: _SymbolString
    sample: _SymbolString
    depth: int
    ranked: int

    @property
    def width(self) -> int:
        return sum(self._field_widths)

    @property
    def _field_widths(self) -> list[int]:
        symbol_width = self.string.width
        rank_width = self.sample.width
        return [
            1,
            2 * symbol_width,
            (self.depth - self.ranked) * symbol_width,
            rank_width,
            rank_width,
        ]

    def positions(self, block: Block) -> np.ndarray:
        return _required_suffixes(block, self.string.level, self.depth)

    def keys(self, block: Block, positions: np.ndarray) -> np.ndarray:
        tail_slice = (positions + self.ranked, self.depth - self.ranked)
        mod2_offset = (len(_remaining_symbols(block, self.string.level)) + 1) // 3
        sample_slices = [((positions + 1) // 3, 1), (mod2_offset + positions // 3, 1)]
        residues = (positions % 3).astype(np.uint8)[:, None]
        symbols = self.string.spelled(block, (positions, 2), tail_slice)
        return np.hstack(
            [residues, *symbols, *self.sample.spelled(block, *sample_slices)]
        )

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank suffixes by merging the residue classes pairwise and counting smaller suffixes.

        A suffix is compared with its own class in two merges but with each other class in only one,
        so suffixes from other classes are counted twice.
        """
        doubled_counts = np.zeros(len(keys), np.int64)
        for shift in range(3):
            rows = np.flatnonzero((keys[:, 0] + shift) % 3)
            fields = np.split(keys.take(rows, 0), np.cumsum(self._field_widths), axis=1)
            residue, head, tail, mod1_rank, mod2_rank, _ = fields
            is_mod1 = (residue + shift) % 3 == 1
            shift_bytes = shift * self.string.width
            sample_rank = np.where(is_mod1, mod1_rank, mod2_rank)
            ranks = byte_ranks(
                np.hstack([head[:, :shift_bytes], sample_rank, tail[:, shift_bytes:]])
            )
            is_mod1 = is_mod1.ravel()
            num_smaller = arrays.lengths_to_offsets(np.bincount(ranks))[ranks]
            num_smaller_mod1 = arrays.lengths_to_offsets(
                np.bincount(ranks[is_mod1], minlength=len(rows))
            )[ranks]
            doubled_counts[rows] += num_smaller + np.where(
                is_mod1, num_smaller - num_smaller_mod1, num_smaller_mod1
            )
        num_smaller = doubled_counts // 2
        return (np.cumsum(np.bincount(num_smaller) > 0) - 1)[num_smaller]


@dataclass(frozen=True)
class _OrderWithOrigins:
    """Orders suffixes of the original texts, appending the document id and offset to each key."""

    suffixes: SortOrder

    @property
    def width(self) -> int:
        return self.suffixes.width + _ID_BYTES + _START_BYTES

    def positions(self, block: Block) -> np.ndarray:
        return self.suffixes.positions(block)

    def keys(self, block: Block, positions: np.ndarray) -> np.ndarray:
        doc_ids, starts = _locate_in_documents(block, positions)
        sortable_ids = doc_ids.view(np.uint64) ^ np.uint64(1 << 63)
        origins = [
            _to_sortable_bytes(sortable_ids, _ID_BYTES),
            _to_sortable_bytes(starts, _START_BYTES),
        ]
        return np.hstack([self.suffixes.keys(block, positions), *origins])

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        return self.suffixes.ranks(np.ascontiguousarray(keys[:, : self.suffixes.width]))

    def repeats(self, keys: np.ndarray) -> np.ndarray:
        """Flag each suffix that has the same prefix as its predecessor in the suffix array."""
        prefix_ranks = self.ranks(keys)
        suffix_array = np.argsort(
            prefix_ranks << 32 | byte_ranks(keys[:, self.suffixes.width :])
        )
        is_repeat = np.empty(len(keys), bool)
        is_repeat[suffix_array] = ~arrays.changes(prefix_ranks[suffix_array])
        return is_repeat


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Select the values for the next level: positions 1 modulo 3, then positions 2 modulo 3."""
    return np.concatenate([values[1::3], values[2::3]])


def _remaining_symbols(block: Block, level: int) -> np.ndarray:
    """For each position at ``level``, return the number of whole symbols left in its segment."""
    lengths = np.array(block["lengths"], np.int32)
    remaining = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths)
    remaining -= np.arange(len(remaining), dtype=np.int32)
    for _ in range(level):
        remaining = _take_sample_positions(remaining) // 3
    return remaining


def _required_suffixes(block: Block, level: int, depth: int) -> np.ndarray:
    """Return the positions at ``level`` whose ranks are needed to sort the target suffixes.

    Positions with fewer than ``depth`` symbols left are excluded.
    """
    size = sum(block["lengths"])
    starts = np.array(block.get("wanted_starts", [0]), np.int64)
    ends = np.array(block.get("wanted_ends", [size]), np.int64)
    is_required = arrays.spans_to_mask(starts, ends, size)
    for _ in range(level):
        # Merging a suffix requires the ranks of the sampled suffixes in its first three positions.
        padded = np.concatenate([[False, False], is_required])
        is_required = _take_sample_positions(is_required | padded[1:-1] | padded[:-2])
    return np.flatnonzero(is_required & (_remaining_symbols(block, level) >= depth))


def _locate_in_documents(
    block: Block, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in a block's text to document ids and offsets within those documents."""
    doc_ids, starts, lengths = (
        np.array(block[name], np.int64) for name in ("doc_ids", "starts", "lengths")
    )
    segment_idx = arrays.segment_ids(lengths)[positions]
    return (
        doc_ids[segment_idx],
        positions + (starts - arrays.lengths_to_offsets(lengths)[:-1])[segment_idx],
    )


def _to_sortable_bytes(values: np.ndarray, width: int) -> np.ndarray:
    """Encode integers as rows of big-endian bytes, so byte order matches numeric order."""
    return np.ascontiguousarray(
        values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    )
