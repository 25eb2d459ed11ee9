from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from galewatch.llm import queries
from galewatch.llm.encoding import tokenizer_path


@pytest.fixture(scope="session")
def bpe_file() -> str:
    return tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_file() -> str:
    return tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def piece_library(piece_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_file)


@pytest.fixture(scope="session")
def plain_ids(bpe_file):
    """Return a reference encoder that tokenizes a whole text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in queries.table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
