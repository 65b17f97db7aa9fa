from __future__ import annotations

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_repetitive_texts, read_texts
from tierline.llm.tokenizing import TextEncoder

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x00\x7f\x85\u00a0\u2003\u3000.,'<1sé漢🙂"]
TEXT_FRAGMENTS += ["the", "ll", "\n\n", "<|endoftext|>"]


def encode_to_lists(encoder: TextEncoder, texts: list[str | None]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    token_ids = [encoded.ids(slice(row, row + 1)).tolist() for row in range(len(texts))]
    assert encoded.counts().tolist() == [len(row_tokens) for row_tokens in token_ids]
    return token_ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == [plain_ids(text) for text in texts]


def test_document_token_ids_match_full_text_encoding(encoder, plain_ids, sample_folder):
    texts = [*read_texts(sample_folder).values(), *make_repetitive_texts().values()]
    assert encode_to_lists(encoder, texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_type_falls_back_to_full_text_encoding(encoder):
    other_encoder = TextEncoder.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = ["Hello,  World.\n\nAgain", None, "", "x"]
    tokenizer = Tokenizer.from_str(other_encoder.definition)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encode_to_lists(other_encoder, texts) == expected
    assert other_encoder.version != encoder.version
