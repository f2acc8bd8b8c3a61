"""Build a training mix: quality filtering, language filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the full output of the previous stage as its input for fitting and filtering. Results are checkpointed
as Parquet on shared storage, so executor loss does not trigger recomputation of earlier stages. Every stage preserves
extra columns regardless of their names, treats null text as an empty string, and returns empty output for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from tickloom.llm.columns import make_unique_column_name, word_count
from tickloom.llm.corpus import read_table
from tickloom.llm.decontamination import decontaminate, index_benchmark
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.language_id import fit_languages, filter_by_language
from tickloom.llm.mixing import explode_copies, plan_mix, round_robin_weights
from tickloom.llm.plans import SOURCE_WEIGHTS, classifier_holdout
from tickloom.llm.quality_classifier import fit_quality, filter_by_quality
from tickloom.session import build_session
from tickloom.sources.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all rows if the training labels lack either class."""
    model = fit_quality(
        docs.filter(~classifier_holdout()), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model) if model.informed else docs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confidently detected language, regardless of their ``lang`` label.

    Keep all rows if there are no language labels to train on.
    """
    model = fit_languages(docs.filter(~classifier_holdout()))
    return filter_by_language(docs, model) if model.languages else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest ID per group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, strip smaller benchmark overlaps, and update ``n_chars`` where the text changed."""
    original_length_col = make_unique_column_name(docs, "length_before")
    benchmark_index = index_benchmark(read_table(spark, sf_dir, "benchmark"))
    clean_docs = decontaminate(
        docs.withColumn(original_length_col, octet_length("text")), benchmark_index
    )
    n_chars = when(
        octet_length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return clean_docs.withColumn("n_chars", n_chars).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per sampled copy, indexed by ``copy``.

    A null source is treated as a separate source.
    """
    nested_docs = docs.select("doc_id", "source", struct("*").alias("document"))
    n_words = word_count("document.text")
    identity_cols = ("doc_id", "document.text")
    mix = explode_copies(
        plan_mix(
            nested_docs,
            n_words,
            round_robin_weights(SOURCE_WEIGHTS),
            identity=identity_cols,
        )
    )
    return mix.select(
        col("document").withField("copy", col("copy")).alias("document")
    ).select("document.*")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        docs = checkpointer.advance(partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a corpus folder into a training mix."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
