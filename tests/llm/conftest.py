import random

import pytest

from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, junk, prose, write_corpus
from tickloom.sources.scratch import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_corpus(sample_market) -> str:
    """Return the sample corpus directory (about 1,000 documents), shared with the sample market data."""
    return sample_market


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Create a small corpus of edge cases: nulls, duplicates, low-quality text and borderline benchmark overlaps."""
    rng = random.Random(0)
    item = prose(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:60_000],
        *(junk(rng, 60) for _ in range(8)),
        "a b a b a\n\na b\n \n \na b\na b\r",
    ]
    texts += [
        f"{prose(rng, n_words)} {' '.join(item.upper().split()[:13])}"
        for n_words in (0, 247, 248)
    ]
    texts += [
        " ".join(item.split()[:12]),
        "so: Short-Item!",
        "- x\n" * 60,
        "well then ...\n" * 30,
        "Lorem ipsum dolor",
    ]
    benchmark = [
        (9, item),
        (10, item),
        (10, item),
        (2, "short item"),
        (3, None),
        (4, "..."),
        (5, "item"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=enumerate(texts),
        benchmark=benchmark,
    )


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
