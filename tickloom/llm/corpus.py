"""Parquet datasets in a corpus directory, each stored as ``<corpus_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tickloom.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a dataset with the columns listed in ``SCHEMAS``. Stored types are preserved, so item ids may be strings."""
    return spark.read.parquet(dataset_path(corpus_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Return a predicate for documents in the holdout fold, assigned by the CRC-32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
