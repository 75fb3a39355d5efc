"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from ebbwatch.llm.queries import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
