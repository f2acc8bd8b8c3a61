"""Column expressions and DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    sha2,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 16


def text_or_empty(column: Column | str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with an empty string."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def word_count(column: Column | str) -> Column:
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("bigint")


def digest(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits. Values with equal digests are treated as equal."""
    return substring(unhex(sha2(value, 256)), 1, _DIGEST_BYTES)


def row_digest(row_id: Column, text_digest: Column) -> Column:
    """Hash the id and text digest into a row key that tolerates null or reused ids and avoids duplicate-text skew."""
    return digest(
        concat(text_digest, coalesce(row_id.cast("string"), lit("")).cast("binary"))
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns with the same names and preserving the rest."""
    struct_col = make_unique_column_name(df, "result")
    df = df.withColumn(struct_col, struct_expr)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def select_one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one arbitrary matching row per key in the single-column ``keys_df``, shuffling ``df`` only once."""
    key_col = make_unique_column_name(df, "key")
    row_number_col = make_unique_column_name(df, "place")
    matched_df = df.withColumn(key_col, key).join(
        keys_df.toDF(key_col), key_col, "left_semi"
    )
    ranked_df = matched_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
