from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from stepflow.llm.tables import tokenizer_file
from stepflow.llm.tokenizer import TextEncoder
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(request) -> Iterator[None]:
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 3}
    ):
        yield


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return TextEncoder(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
