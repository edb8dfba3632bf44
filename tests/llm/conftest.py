import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fluewatch.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder):
    """Return a reference encoder that converts a whole text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
