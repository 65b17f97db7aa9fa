from __future__ import annotations

from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import SMALL_TASK_CONF
from tests.settings import overridden
from tierline.llm.tokenizing import TextEncoder


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    with overridden(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return TextEncoder.from_file()


@pytest.fixture(scope="session")
def plain_ids(encoder):
    """Return a function that computes reference token ids by tokenizing the full text directly."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
