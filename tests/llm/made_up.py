"""Test data generators. All words, texts, pages and addresses are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tickloom.llm.corpus import SCHEMAS

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "ch en ge sch ung ein ber keit tz pf ü ä".split(),
    "el": "κα τα λο γος πο λη μα θη ση".split(),
}
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "key place result found draw lot line kept words lines root prediction probability name.with.dots".split()


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 4])))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "en") -> str:
    """Generate ``count`` words of text, with ten words per sentence and five sentences per line."""
    tokens = words(rng, count, lang)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 5]) for start in range(0, len(sentences), 5)
    )


def junk(rng: random.Random, count: int) -> str:
    tokens = words(rng, count)
    return rng.choice(
        [
            "### ".join(tokens),
            "!! ".join(tokens).upper(),
            " | ".join(tokens),
            " ".join(tokens[:1] * count),
        ]
    )


LONG_TEXT = prose(random.Random(0), 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÄÖ äö İ ß",
    "a\u00a0b\u2028c\x85d",
    "nul\x00byte 😀 <s>",
    "123 456 ...",
]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus table's schema. Missing trailing fields default to null."""
    schema = pa.schema(
        [
            (column, _TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' temporary columns."""
    return with_conflicting_columns(make_dataframe(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("mine"), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(
        row[name] == {"mine": name} for row in rows for name in CONFLICTING_COLUMNS
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
