"""Reference tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a function that encodes a full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
