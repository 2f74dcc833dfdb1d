"""Tokenizer vocabulary fixtures for the corpus tests."""

import os

import pytest

from firmwatch.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir) -> str:
    return resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir) -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
