import pytest
import tiktoken

from quotewright.llm.bpe import Vocabulary
from quotewright.llm.pretokens import PATTERN
from tests.llm.corpus import SKEW_CONF
from tests.support import configured


@pytest.fixture
def crowded(spark):
    with configured(spark, SKEW_CONF):
        yield


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    """Return a reference encoder that uses tiktoken with the same merge ranks."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
