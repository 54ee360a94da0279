import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.samples import documents, edge_case_documents
from tillhouse.llm.encoding import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return documents(spark, {})


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
