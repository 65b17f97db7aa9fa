"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word once per batch."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tierline.llm import arrays
from tierline.llm.texts import TextBuffer, slice_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_CHUNKS_PER_STRING = 256
_STRINGS_PER_CALL = 64


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer that is serialized with the task, so executors don't need the tokenizer file."""

    name: str
    definition: str

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> TextEncoder:
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        return cls(file.stem, file.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """An identifier that changes whenever the vocabulary or tokenization rules change."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> EncodedTexts:
        """Encode texts without adding special tokens. The ids match encoding each text whole."""
        chunks, chunk_counts = [], [np.zeros(0, np.int64)]
        for rows in slice_by_bytes(texts):
            batch = TextBuffer.of(texts[rows])
            split_points = self._cuts(batch)
            chunks.append(TextBuffer(batch.data, split_points).to_arrow())
            chunk_counts.append(np.diff(np.searchsorted(split_points, batch.offsets)))
        encoded = (
            pa.chunked_array(chunks, pa.binary()).dictionary_encode().combine_chunks()
        )
        ids, id_offsets = self._encode_each(TextBuffer.of(encoded.dictionary))
        text_offsets = arrays.lengths_to_offsets(np.concatenate(chunk_counts))
        return EncodedTexts(encoded.indices.to_numpy(), text_offsets, ids, id_offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length per token id for a plain byte-level BPE, otherwise None (unsafe to chunk)."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        is_plain_bpe = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model := tokenizer.model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
            and not any(
                re.search(r"[\s.,]", str(token)) for token in added_tokens.values()
            )
        )
        if not is_plain_bpe:
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        sizes[list(added_tokens)] = [
            len(str(token).encode()) for token in added_tokens.values()
        ]
        return sizes

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """A lookup table of byte values that can never start whitespace or an added token."""
        starts_word = np.arange(256) > ord(" ")
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        starts_word[
            [*_SPACE_LEAD_BYTES, *(str(token).encode()[0] for token in added_tokens)]
        ] = False
        return starts_word

    def _word_starts(self, texts: TextBuffer) -> np.ndarray:
        """Flag the last whitespace before each word as a token start. Includes the end offset."""
        starts = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(texts.is_space()[:-1])
        starts[spaces] = self._opens_word[texts.data[spaces + 1]]
        starts[texts.offsets - 1] = False
        return starts

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return the offsets where the texts can be split without changing their tokenization."""
        if self._token_bytes is None:
            return np.unique(texts.offsets)
        is_split_point = self._word_starts(texts)
        is_punctuation = (texts.data == ord(".")) | (texts.data == ord(","))
        is_split_point[1:-1] |= texts.between("a", "z")[:-1] & is_punctuation[1:]
        is_split_point[texts.offsets] = True
        return np.flatnonzero(is_split_point)

    def _encode_each(self, chunks: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-chunk offsets, encoding words together where safe."""
        if self._token_bytes is None:
            ids = list(self._ids_of(chunks))
            return _concat_ids(ids), arrays.lengths_to_offsets(
                np.array([len(chunk_ids) for chunk_ids in ids], np.int64)
            )
        is_boundary = ~self._word_starts(chunks)[chunks.offsets]
        is_boundary[::_CHUNKS_PER_STRING] = True
        ids = _concat_ids(
            list(self._ids_of(TextBuffer(chunks.data, chunks.offsets[is_boundary])))
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), chunks.offsets
        )

    def _ids_of(self, texts: TextBuffer) -> Iterator[np.ndarray]:
        for strings in batched(
            texts.to_arrow().view(pa.string()).to_pylist(), _STRINGS_PER_CALL
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                yield np.array(encoding.ids, np.uint32)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: chunk indices per text and token ids per distinct chunk."""

    chunks: np.ndarray
    text_offsets: np.ndarray
    chunk_ids: np.ndarray
    chunk_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return arrays.segment_sums(self._chunk_sizes[self.chunks], self.text_offsets)

    def ids(self, rows: slice) -> np.ndarray:
        """Return the concatenated token ids for a slice of texts."""
        chunks = self.chunks[
            self.text_offsets[rows.start] : self.text_offsets[rows.stop]
        ]
        return self.chunk_ids[
            arrays.ranges(self.chunk_offsets[chunks], self._chunk_sizes[chunks])
        ]

    @cached_property
    def _chunk_sizes(self) -> np.ndarray:
        return np.diff(self.chunk_offsets).astype(np.int32)


def _concat_ids(ids: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *ids])
