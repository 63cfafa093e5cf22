"""Tokenizer fixtures and a low shuffle partition count to limit Python task overhead."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.tokens import TokenEncoder, get_vocabulary_path
from tests.support.fixtures import settings


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> Iterator[None]:
    """Use three shuffle partitions in tests that need Spark."""
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> TokenEncoder:
    """Return the token encoder used by the jobs."""
    return jobs.load_word_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoding function that calls the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(jobs.WORD_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]
