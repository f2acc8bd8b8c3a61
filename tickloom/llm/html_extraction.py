"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

Training labels come from a page's reference text if available, or else from its ``article`` or ``main`` element. Each
page is used twice, once with semantic tags and names masked, so that the model also generalizes to pages without
semantic markup. Extraction runs in a single pass with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tickloom.llm.batches import map_slices
from tickloom.llm.chain_crf import ChainCrf, Chains, train
from tickloom.llm.columns import text_or_empty
from tickloom.llm.html_blocks import parse_page
from tickloom.llm.html_features import (
    FEATURE_BITS,
    FEATURES,
    extract_block_features,
    infer_markup_labels,
)

# Initial weights. Features absent from the training data keep these values.
_PRIOR_WEIGHTS = {
    "bias": -2.0,
    "in_furniture": -18.0,
    "in_main_element": 6.0,
    "outside_main_element": -8.0,
    "named_content": 1.0,
    "is_headline": 2.0,
    "many_words": 1.0,
    "mostly_links": -6.0,
    "notice_phrase": -3.0,
    "in_densest_parent": 3.0,
    "after_densest_parent": -2.0,
    "beside_headline": 2.0,
    "before_headline": -3.0,
    "after_closing_heading": -7.0,
}
_PRIOR_TRANSITIONS = [[[0.0, -0.25], [-0.25, 0.0]], [[0.0, -1.0], [-1.0, 0.0]]]
PRIOR = ChainCrf(
    np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in FEATURES]),
    np.array(_PRIOR_TRANSITIONS),
    FEATURE_BITS["follows_sibling"],
)
# Scale the prior strength with the sample size, since pages sharing a template are highly correlated.
_PRIOR_STRENGTH_PER_CHAIN = 0.02
_BLOCKS_PER_CHAIN = 128


def _build_labelled_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            features = extract_block_features(page)
            if row["main_text"] is None:
                labels = infer_markup_labels(features) or []
            else:
                reference_lines = {
                    " ".join(line.split()) for line in row["main_text"].split("\n")
                }
                labels = [block.text in reference_lines for block in page.blocks]
            for feature_variant in (
                features,
                extract_block_features(page, use_markup=False),
            ):
                for start in range(0, len(labels), _BLOCKS_PER_CHAIN):
                    chunk = slice(start, start + _BLOCKS_PER_CHAIN)
                    chains.append(
                        {
                            "draw": row["draw"],
                            "features": feature_variant[chunk],
                            "labels": labels[chunk],
                        }
                    )
        if chains:
            yield pa.RecordBatch.from_pylist(chains)


def fit_extractor(
    pages: DataFrame,
    max_chains: int = 4000,
    *,
    main_text: str | None = None,
    page_id: str = "page_id",
    html: str = "html",
) -> ChainCrf:
    """Train on a deterministic sample of at most ``max_chains`` chains of up to 128 blocks (about two per page).

    ``main_text`` names a column of reference extractions, one block per line. If it is omitted or null, labels are
    inferred from the page's markup, or the page is skipped. Returns the prior if no page can be labelled.
    """
    reference_text = col(main_text) if main_text else lit(None).cast("string")
    sample_key = pmod(xxhash64(page_id), lit(1 << 53)) / (1 << 53)
    candidates_df = pages.select(
        sample_key.alias("draw"),
        text_or_empty(html).alias("html"),
        reference_text.alias("main_text"),
    )
    sample_df = candidates_df.filter(col("draw") * (2 * pages.count()) <= max_chains)
    chains = sample_df.mapInArrow(
        _build_labelled_chains,
        "draw double, features array<bigint>, labels array<boolean>",
    )
    chains = chains.orderBy(xxhash64("draw", "features", "labels")).take(max_chains)
    if not chains:
        return PRIOR
    examples = Chains(
        [chain.features for chain in chains], [chain.labels for chain in chains]
    )
    return train(PRIOR, examples, _PRIOR_STRENGTH_PER_CHAIN * len(chains))


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html: str = "html"
) -> DataFrame:
    """Add or overwrite ``text`` with the blocks the model labels as main text, one per line in document order.

    Long or malformed pages are parsed in full. Null, empty and boilerplate-only pages produce an empty string.
    Rows are processed independently, regardless of id, and all other columns are preserved.
    """

    def extract_page_text(source: str) -> str:
        page = parse_page(source)
        return "\n".join(
            block.text
            for block, is_content in zip(
                page.blocks, model.decode(extract_block_features(page))
            )
            if is_content
        )

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, sources.to_pylist()), pa.string())

    extract_udf = arrow_udf(lambda batch: map_slices(extract_batch, batch), "string")
    return pages.withColumn("text", extract_udf(text_or_empty(html)))
