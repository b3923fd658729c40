"""Tokenizer and small DataFrame fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sensorlake.llm.inputs import WORD_TOKENIZER, get_tokenizer
from sensorlake.llm.tokenizing import TokenizerFile
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def words() -> TokenizerFile:
    return get_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])
