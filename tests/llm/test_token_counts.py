import os

import pytest
from pyspark.sql.functions import lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests import by_hand
from tests.compare import assert_rows
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tickloom.llm import plans
from tickloom.llm.columns import digest
from tickloom.llm.token_counts import TokenCountCache, count_tokens, load_tokenizer

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of tokenizers",
)


def path_of(filename=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_token_cache(spark, cache_dir, tokenizer_file=plans.TOKENIZER_FILE):
    return TokenCountCache(
        spark, str(cache_dir), load_tokenizer(spark, path_of(tokenizer_file))
    )


def test_corpus_token_counts_match_sentencepiece(spark, sample_corpus):
    encode = SentencePieceProcessor(model_file=path_of()).encode
    rows = by_hand.rows(sample_corpus, "documents")
    counts = [(row["doc_id"], row["text"], len(encode(row["text"]))) for row in rows]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in counts
    ]
    assert_rows(plans.token_counts(spark, sample_corpus), expected)


def test_preserves_edge_case_rows_and_deduplicates_cache_entries(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        (None, "no id"),
        (None, "nor here"),
        (3, "one"),
        (3, "id used twice"),
    ]
    cache = make_token_cache(spark, tmp_path)
    encode = SentencePieceProcessor(model_file=path_of()).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(documents(spark, rows), cache), expected)
    assert cache.entries().count() == len({text or "" for _, text in rows})


def test_reuses_cached_counts_and_appends_only_cache_misses(spark, tmp_path):
    cache = make_token_cache(spark, tmp_path)
    # Seed a sentinel count that no tokenizer would return, duplicated to simulate writes from two jobs.
    seed_df = spark.range(2).select(
        digest(lit("known")).alias("digest"), lit(99).cast("bigint").alias("n_tokens")
    )
    seed_df.write.parquet(
        str(tmp_path / f"tokenizer={cache.tokenizer.version}"), "append"
    )
    for _ in range(2):
        counts_df = count_tokens(
            documents(spark, [(1, " known "), (2, "new"), (3, "new ")]),
            cache,
            normalise=trim,
        )
        assert_rows(counts_df, [(1, 5, 99), (2, 3, 1), (3, 3, 1)])
        assert cache.entries().count() == 3


def test_shared_cache_directory_isolates_counts_by_tokenizer(spark, tmp_path):
    text = "Überraschung <|endoftext|>"
    bpe_file = "byte_bpe_50k.json"
    count_tokens(documents(spark, [(1, text)]), make_token_cache(spark, tmp_path))
    expected = len(
        Tokenizer.from_file(path_of(bpe_file)).encode(text, add_special_tokens=False)
    )
    assert (
        count_tokens(
            documents(spark, [(1, text)]), make_token_cache(spark, tmp_path, bpe_file)
        )
        .first()
        .n_tokens
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert count_tokens(
        documents(spark, []), make_token_cache(spark, tmp_path)
    ).isEmpty()
