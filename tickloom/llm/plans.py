"""Predefined jobs over a corpus directory. Each applies one operator to a full dataset and returns per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size

from tickloom.llm import quality_rules
from tickloom.llm.columns import word_count
from tickloom.llm.corpus import held_out, read_table
from tickloom.llm.decontamination import find_contamination, index_benchmark
from tickloom.llm.html_extraction import extract_main_text, fit_extractor
from tickloom.llm.jaccard_join import compute_jaccard_classes
from tickloom.llm.katz import fit_katz, score_texts
from tickloom.llm.language_id import fit_languages, identify_languages
from tickloom.llm.mixing import plan_mix, round_robin_weights
from tickloom.llm.quality_classifier import THRESHOLD, fit_quality, score_quality
from tickloom.llm.token_counts import TokenCountCache, count_tokens, load_tokenizer
from tickloom.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls
from tickloom.sources.scratch import materialize, scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def classifier_holdout() -> Column:
    """Return a predicate selecting the 25% of documents held out for classifier evaluation."""
    return held_out(folds=4, fold=2)


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length.

    The tokenizer is loaded from ``TOKENIZER_DIR`` by default. Without ``cache_dir``, the cache lasts for this run only.
    """
    tokenizer_path = (
        tokenizer_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    )
    cache_dir = cache_dir or scratch_folder(spark, "token-counts")
    cache = TokenCountCache(spark, cache_dir, load_tokenizer(spark, tokenizer_path))
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), cache)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix that repeats each source at most 3 times."""
    documents = read_table(spark, corpus_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size")),
        "document-sizes",
    )
    plan = plan_mix(sizes, col("size"), round_robin_weights(SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier fitted on the training split."""
    documents = read_table(spark, corpus_dir, "documents")
    model = fit_quality(
        documents.filter(~classifier_holdout()), read_table(spark, corpus_dir, "labels")
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", classifier_holdout().alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, using an extractor trained on pages that mark up their main content."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    documents = read_table(spark, corpus_dir, "documents")
    predicted = identify_languages(
        documents, fit_languages(documents.filter(~classifier_holdout()))
    )
    return predicted.select(
        "doc_id", classifier_holdout().alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the corpus."""
    documents = read_table(spark, corpus_dir, "documents")
    holdout = held_out(folds=10, fold=0)
    model = fit_katz(documents.filter(~holdout))
    train_tokens = lit(model.smoothing.tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(documents, model)
    return scores.select(
        "doc_id",
        holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    index = index_benchmark(read_table(spark, corpus_dir, "benchmark"))
    return find_contamination(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), index
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on the URLs that match a rule."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    ).drop("url")


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules, and results under the base and web text policies."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, corpus_dir, "documents")
    )
    rule_results = quality_rules.persist_rule_results(
        rule_results, f"{scratch_folder(spark, 'rule-ledger')}/rows"
    )
    return quality_rules.apply_policy(
        rule_results, quality_rules.WEB_TEXT_POLICY
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.passes()).alias("base_failed"),
        *("kept", "failed_rules", "policy"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return compute_jaccard_classes(read_table(spark, corpus_dir, "documents"))
