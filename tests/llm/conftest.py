import os

import pytest
from tokenizers import Tokenizer

from paysift.llm.queries import BYTE_LEVEL_TOKENIZER
from paysift.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a vocabulary name to its file path."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of vocabulary files")
    return vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path(vocabulary) -> str:
    return vocabulary(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path):
    """Return a function that encodes a whole text to reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
