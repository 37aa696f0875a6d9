from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tillstream.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, load_corpus_encoder


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def encoder(spark):
    return load_corpus_encoder(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizers library directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
