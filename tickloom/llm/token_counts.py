"""Token counts cached by content digest, so that no text is encoded twice with the same tokenizer.

Each document's normalised text is hashed, and the digests are joined to the counts cached for the tokenizer version.
Cache misses are deduplicated by digest and encoded, and their counts are appended to the cache.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from tickloom.llm.batches import map_slices
from tickloom.llm.columns import (
    digest,
    select_one_row_per_key,
    row_digest,
    text_or_empty,
)
from tickloom.operators.rows import lookup_join
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize

MAX_TOKENIZER_BYTES = 64 << 20
_LIBRARIES = {"model": "sentencepiece", "json": "tokenizers"}
_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file and the library that reads it."""

    library: str
    content: bytes

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: the file contents, library name and library version."""
        release = f"{self.library} {metadata.version(self.library)}\n".encode()
        return hashlib.sha256(release + self.content).hexdigest()[:32]

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts the tokens in each text, without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]
        import tokenizers

        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            len(model.encode(text, add_special_tokens=False)) for text in texts
        ]


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read a SentencePiece ``.model`` or a tokenizers ``.json`` file from any file system accessible to Spark."""
    library = _LIBRARIES.get(path.rpartition(".")[2])
    if library is None:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    return Tokenizer(library, Location(spark, path).read_bytes(MAX_TOKENIZER_BYTES))


class TokenCountCache:
    """Token counts stored as Parquet under ``cache_dir``. Only this tokenizer version's partition is read."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer
    ) -> None:
        self.tokenizer = tokenizer
        self._entries = Location(spark, cache_dir) / f"tokenizer={tokenizer.version}"
        self._entries.make_folder()

    def entries(self) -> DataFrame:
        """Read ``digest`` and ``n_tokens``. Concurrent cache misses on the same text can leave duplicate entries."""
        return self._entries.spark.read.schema(_ENTRY_SCHEMA).parquet(
            self._entries.path
        )

    def add(self, texts: DataFrame) -> None:
        """Encode the ``text`` column and append the token counts to the cache."""
        tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
            (self.tokenizer.library, self.tokenizer.content)
        )

        @arrow_udf("bigint")
        def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = Tokenizer(*tokenizer_broadcast.value).counter()
            for batch in batches:
                yield map_slices(
                    lambda chunk: pa.array(count(chunk.to_pylist()), pa.int64()), batch
                )

        counts = texts.select(
            digest(col("text")).alias("digest"), n_tokens("text").alias("n_tokens")
        )
        counts.write.mode("append").parquet(self._entries.path)


def count_tokens(
    documents: DataFrame,
    cache: TokenCountCache,
    *,
    normalise: Callable[[Column], Column] = lambda text: text,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the normalised text's ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Null text is treated as empty (0 tokens), and invalid UTF-8 becomes U+FFFD. Use ``normalise`` for any other
    preprocessing that training applies before encoding; texts that normalise to the same value share a cache entry.
    Long texts are not truncated. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input gives no rows.
    """
    texts = documents.select(
        col(doc_id).alias("doc_id"),
        text_or_empty(normalise(text_or_empty(text))).alias("text"),
    )
    text_digest = digest(col("text"))
    n_bytes = octet_length("text").cast("bigint")
    digests = materialize(
        texts.select("doc_id", text_digest.alias("digest"), n_bytes.alias("n_bytes")),
        "text-digests",
    )

    unique_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    misses = unique_digests.join(cache.entries(), "digest", "left_anti")
    misses = materialize(
        misses.select(row_digest(col("doc_id"), col("digest")).alias("row")),
        "cache-misses",
    )
    if not misses.isEmpty():
        cache.add(
            select_one_row_per_key(
                texts, row_digest(col("doc_id"), text_digest), misses
            )
        )

    counts = cache.entries().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return lookup_join(digests, counts.hint("merge"), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )
