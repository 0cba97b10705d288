"""Shared fixtures for the LLM operator tests."""

import pytest

from mergemart.llm.queries import TOKENIZER_FILE, read_table
from mergemart.llm.tokenization import Tokenizer
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load(TOKENIZER_FILE)
