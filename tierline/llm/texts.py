"""Vectorized word splitting, line splitting and hashing for texts stored in one UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.arrays import lengths_to_offsets, batch_slices, ranges, mix_bits

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Processing texts in slices of this size keeps per-word and per-byte intermediate arrays small.
SLICE_BYTES = 1 << 20

_SLICES_PER_GROUP = 8
_MAX_CONTINUATION_BYTES = 3
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges. The spans of text ``i`` have indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Extract each byte range as a separate text. Ranges may overlap."""
        data = memoryview(self.data)
        joined = b"".join(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return TextBuffer(
            np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy with sorted, disjoint byte ranges removed. No range may cross texts."""
        remaining = self.excerpts(
            np.insert(ends, 0, 0), np.append(starts, len(self.data))
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBuffer(remaining.data, self.offsets - removed_before)

    def whole_characters(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand sorted, disjoint ranges to UTF-8 character boundaries, keeping them disjoint."""
        is_mid_char = np.append(self.is_continuation(), False)
        is_mid_char[self.offsets] = False
        for _ in range(_MAX_CONTINUATION_BYTES):
            starts = starts - is_mid_char[starts]
            ends = ends + is_mid_char[ends]
        return np.maximum(starts, np.insert(ends, 0, 0)[:-1]), ends

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the given inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def is_continuation(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def lower_ascii(self) -> TextBuffer:
        return TextBuffer(
            self.data + self.between("A", "Z") * np.uint8(32), self.offsets
        )

    def words(self) -> Spans:
        return self._runs(~self.is_space())

    def lines(self) -> Spans:
        """Return the spans of all non-empty lines."""
        return self._runs(self.data != ord("\n"))

    def spaced(self, words: Spans) -> TextBuffer:
        """Return each word as a separate text with one trailing space."""
        offsets = lengths_to_offsets(words.ends - words.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[in_word] = self.data[~self.is_space()]
        return TextBuffer(data, offsets)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        lengths = spans.ends - spans.starts
        hashes = mix_bits(
            self.leading_hashes(spans.starts, lengths) + lengths.view(np.uint64)
        )
        long_span_ids = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, extra_chunks)
        offsets = 8 * ranges(1, extra_chunks)
        chunk_hashes = self.leading_hashes(
            spans.starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        chunk_hashes = mix_bits(mix_bits(chunk_hashes - offsets.view(np.uint64)))
        hashes[long_span_ids] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def leading_hashes(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash up to the first eight bytes of each range."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return mix_bits(windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    def _runs(self, mask: np.ndarray) -> Spans:
        before = np.insert(mask, 0, False)
        after = np.append(mask, False)
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(after & is_boundary)
        return Spans(
            starts,
            np.flatnonzero(before & is_boundary),
            np.searchsorted(starts, self.offsets),
        )


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``size`` bytes of text each, never splitting a text."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables with about ``size`` bytes of ``text`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max(1, size // _SLICES_PER_GROUP)):
            buffer.append(batch[rows])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_document_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, TextBuffer]]:
    """Yield ids and texts from ``doc_id, text`` batches, about ``size`` bytes at a time."""
    for table in rebatch_by_bytes(batches, size):
        yield table["doc_id"].to_numpy(), TextBuffer.of(table["text"])
