import pytest

from skylag.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from skylag.llm.tokenization import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [], "lang", "toxic")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)
