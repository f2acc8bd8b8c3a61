"""Read and write feed frames as text files in a landing folder, one frame per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from tickloom.sources.datasets import file_stream


def _lines_to_frames(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def read_landed_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read landed frames as ``source_file``, ``split_start`` (file split offset), ``received_at`` and ``payload``."""
    return _lines_to_frames(spark.read.text(path))


def stream_landed_frames(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landed frames as new files arrive, with the same schema as :func:`read_landed_frames`."""
    return _lines_to_frames(file_stream(spark, files_per_batch).text(path))


def land_frames(frames_df: DataFrame, path: str) -> None:
    """Append each ``payload`` to a landing folder as a single line.

    Line breaks are replaced with tabs. JSON treats both as whitespace between tokens and as invalid inside strings.
    """
    line = regexp_replace(coalesce("payload", lit("")), r"[\r\n]", "\t")
    frames_df.select(line).write.mode("append").text(path)
