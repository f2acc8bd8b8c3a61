"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

1. Deduplicate identical texts. Index each distinct text in every tree of the forest, and split the trees into
   subtrees at the prefix length that guarantees the recall. Texts that share no subtree are pruned and never shuffled.
2. Compare each remaining text with an anchor, the most central text of its subtrees. Jaccard distance is a metric,
   so the texts within half the maximum distance of an anchor (its core) are all linked to each other. A large group
   of near-duplicates therefore costs one comparison per text. When only class membership is needed, the core includes
   every text that is linked to the anchor.
3. Partition each anchor's texts into blocks of bounded size. Two blocks form a tile only if they share a subtree,
   and the tile holds only the texts that do. Search each tile's tries for candidates and verify them exactly.
4. Emit each text's link count and one spanning forest edge per tile, rather than all matching pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tickloom.llm.batches import map_slices, sizes_to_offsets, to_utf8_bytes
from tickloom.llm.columns import (
    digest,
    select_one_row_per_key,
    row_digest,
    text_or_empty,
)
from tickloom.llm.lsh_forest import Block, LshForest, find_links
from tickloom.operators.components import component_roots
from tickloom.operators.rows import lookup_join
from tickloom.sources.scratch import IterationCheckpointer, materialize

BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 19
_BLOCKS_PER_LOT = 64


def _compute_signatures(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return each document's ``doc_id``, text digest (``key``) and MinHash ``signature``."""
    signature_udf = arrow_udf(
        lambda batch: map_slices(forest.signatures, batch), "binary"
    )
    signatures = texts.select(
        "doc_id",
        digest(col("text")).alias("key"),
        signature_udf("text").alias("signature"),
    )
    return materialize(signatures, "signatures")


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    aggs = (
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.first("signature").alias("signature"),
    )
    return materialize(signatures.groupBy("key").agg(*aggs), "distinct-texts")


def _find_shared_subtrees(distinct_texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return the text ``key``, ``subtree`` and subtree size (``members``) for subtrees with more than one text."""
    prefixes = (
        substring("signature", tree * forest.depth + 1, forest.safe_prefix)
        for tree in range(forest.trees)
    )
    subtrees = array(
        *(xxhash64(lit(tree), prefix) for tree, prefix in enumerate(prefixes))
    )
    leaves = distinct_texts.filter(col("signature").isNotNull()).select(
        "key", explode(subtrees).alias("subtree")
    )
    sizes = (
        leaves.groupBy("subtree")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return materialize(
        lookup_join(leaves, sizes.hint("shuffle_hash"), ["subtree"], "inner"),
        "shared-subtrees",
    )


def _select_anchors(leaves: DataFrame) -> DataFrame:
    """Select each text's anchor by size-weighted vote, where each subtree votes for its text with the most neighbours."""
    neighbour_counts = leaves.groupBy("key").agg(F.sum("members").alias("neighbours"))
    scored_leaves = leaves.join(neighbour_counts.hint("shuffle_hash"), "key")
    candidates = scored_leaves.groupBy("subtree").agg(
        F.max(struct("neighbours", "key")).key.alias("anchor")
    )
    votes = lookup_join(leaves, candidates.hint("shuffle_hash"), ["subtree"], "inner")
    votes = votes.groupBy("key", "anchor").agg(F.sum("members").alias("weight"))
    return votes.groupBy("key").agg(
        F.max(struct("weight", "anchor")).anchor.alias("anchor")
    )


def _build_anchored_texts(
    texts: DataFrame, wanted: DataFrame, forest: LshForest, core_similarity: Fraction
) -> DataFrame:
    """Return the ``wanted`` texts with their ``shingles`` and a flag for membership in their anchor's ``core``."""
    key = digest(col("text"))
    rows = select_one_row_per_key(
        texts,
        row_digest(col("doc_id"), key),
        wanted.select(row_digest(col("doc_id"), col("key"))),
    )
    shingle_udf = arrow_udf(
        lambda batch: map_slices(forest.shingle_sets, batch), "array<bigint>"
    )
    shingle_sets = materialize(
        rows.select(key.alias("key"), shingle_udf("text").alias("shingles")),
        "shingle-sets",
    )

    pairs = lookup_join(
        wanted.join(shingle_sets, "key"),
        shingle_sets.toDF("anchor", "anchor_shingles"),
        ["anchor"],
        "inner",
    )
    intersection_size = F.size(array_intersect("shingles", "anchor_shingles")).cast(
        "bigint"
    )
    union_size = F.size("shingles") + F.size("anchor_shingles") - intersection_size
    is_core = (
        intersection_size * core_similarity.denominator
        >= union_size * core_similarity.numerator
    )
    anchored = pairs.withColumns({"core": is_core, "size": F.size("shingles")}).drop(
        "anchor_shingles", "doc_id"
    )
    return materialize(anchored, "anchored-texts")


def _compute_core_links(anchored: DataFrame) -> DataFrame:
    members = anchored.filter("core").select("key", "anchor", "copies")
    core_sizes = members.groupBy("anchor").agg(F.sum("copies").alias("documents"))
    joined = lookup_join(members, core_sizes.hint("shuffle_hash"), ["anchor"], "inner")
    return joined.select("key", col("documents") - col("copies"), "anchor").toDF(
        "key", "links", "root"
    )


def _assign_blocks(
    anchored: DataFrame, leaves: DataFrame, block_texts: int
) -> DataFrame:
    """Add each text's ``block`` to its leaves. A block is a partition of an anchor's core or non-core texts."""
    num_parts = greatest(
        ceil(count("*") / block_texts), ceil(F.sum("size") / BLOCK_SHINGLES)
    ).alias("parts")
    groups = anchored.groupBy("anchor", "core").agg(num_parts)
    texts = lookup_join(
        anchored.select("key", "anchor", "core"),
        groups.hint("shuffle_hash"),
        ["anchor", "core"],
        "inner",
    )
    block = struct("anchor", "core", pmod(xxhash64("key"), col("parts")).alias("part"))
    assignments = leaves.join(
        texts.select("key", block.alias("block")).hint("shuffle_hash"), "key"
    ).drop("members")
    return materialize(assignments, "blocks")


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each text's ``block`` with every ``other`` block that may hold a match not already covered by its core."""
    # Group each core's blocks under one key and all non-core blocks under another, to skip pairs within a core.
    non_core_key = lit(b"")
    assignments = assignments.withColumn(
        "party", when(col("block.core"), col("block.anchor")).otherwise(non_core_key)
    )
    # Encode block sets as bitmasks, so that a text's many subtrees are merged before its blocks are exploded.
    base_block = col("block").withField(
        "part", col("block.part") - col("block.part") % _BLOCKS_PER_LOT
    )
    block_bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        (col("block.part") % _BLOCKS_PER_LOT).cast("int"),
    )
    targets = assignments.groupBy("subtree", "party", "block").count()
    targets = targets.groupBy(
        "subtree", col("party").alias("host"), base_block.alias("lot")
    ).agg(
        bit_or(block_bit).alias("present"),
        bit_or(when(col("count") == 1, block_bit).otherwise(0)).alias("alone"),
    )
    group_pairs = (
        assignments.select("subtree", "party")
        .distinct()
        .join(targets.hint("shuffle_hash"), "subtree")
    )
    group_pairs = group_pairs.filter(
        (col("party") != col("host")) | (col("party") == non_core_key)
    )
    candidates = lookup_join(
        assignments, group_pairs.hint("shuffle_hash"), ["subtree", "party"], "inner"
    )
    self_match_mask = when(
        col("lot") == base_block, col("alone").bitwiseAND(block_bit)
    ).otherwise(0)
    merged_mask = bit_or(col("present").bitwiseXOR(self_match_mask)).alias("bits")
    candidate_masks = candidates.groupBy("key", "block", "lot").agg(merged_mask)
    bit_positions = F.filter(
        sequence(lit(0), lit(_BLOCKS_PER_LOT - 1)), lambda pos: getbit("bits", pos) == 1
    )
    other_block = col("lot").withField("part", col("lot.part") + col("place"))
    return candidate_masks.withColumn("place", explode(bit_positions)).select(
        "key", "block", other_block.alias("other")
    )


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(size)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _tile_links(
    anchored: DataFrame, members: DataFrame, forest: LshForest
) -> DataFrame:
    def build_block(texts: pa.Table) -> Block:
        labels = to_utf8_bytes(texts["signature"].combine_chunks())[0].reshape(
            -1, forest.trees, forest.depth
        )
        shingle_sets = texts["shingles"].combine_chunks()
        return Block(
            labels,
            shingle_sets.flatten().to_numpy(),
            sizes_to_offsets(shingle_sets.value_lengths().to_numpy()),
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by(
            [("second", "ascending"), ("key", "ascending")]
        )
        right_start = int(np.argmax(tile["second"].to_numpy()))
        right = build_block(tile[right_start:])
        src, dst = np.nonzero(
            find_links(
                forest, build_block(tile[:right_start]) if right_start else right, right
            )
        )
        dst += right_start
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = tile["key"].take(_find_component_roots(len(tile), src, dst))
        yield from pa.table(
            {"key": tile["key"], "links": link_counts, "root": roots}
        ).filter(link_counts > 0).to_batches()

    tiles = anchored.join(members.hint("shuffle_hash"), "key").select(
        array(least("block", "other"), greatest("block", "other")).alias("tile"),
        (col("block") > col("other")).alias("second"),
        *("key", "copies", "signature", "shingles"),
    )
    # Range partitioning balances row counts; hash partitioning could put several full tiles together and cause skew.
    tiles = tiles.repartitionByRange("tile")
    return tiles.groupBy("tile").applyInArrow(
        search_tile, "key binary, links bigint, root binary"
    )


def _cluster_texts(
    texts: DataFrame, forest: LshForest, block_texts: int, core_similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the document keys, and each text's class ``root`` and ``n_links``. Texts in one core count as linked."""
    signatures = _compute_signatures(texts, forest)
    distinct_texts = _deduplicate_texts(signatures)
    leaves = _find_shared_subtrees(distinct_texts, forest)
    candidates = materialize(
        distinct_texts.join(_select_anchors(leaves), "key"), "anchors"
    )
    anchored = _build_anchored_texts(texts, candidates, forest, core_similarity)
    links = _tile_links(
        anchored, _assign_tiles(_assign_blocks(anchored, leaves, block_texts)), forest
    )
    links = materialize(links, "tile-links").unionByName(
        materialize(_compute_core_links(anchored), "core-links")
    )
    roots = component_roots(links.select("key", "root")).toDF("key", "root")
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    classes = distinct_texts.join(link_counts, "key", "left").join(roots, "key", "left")
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    classes = classes.select(
        "key", "doc_id", coalesce("root", "key").alias("root"), n_links.alias("n_links")
    )
    return signatures.select("doc_id", "key"), materialize(classes, "text-classes")


def _select_texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(
        col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )


def compute_jaccard_classes(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    *,
    block_texts: int = BLOCK_TEXTS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if their texts are equal, or if the Jaccard similarity of their full-text shingle sets meets
    the threshold. Words are split on whitespace and lowercased (A-Z only). ``n_links`` counts the other rows linked to
    a row. A class is a connected component of rows, identified by its lowest id.

    Null texts are treated as empty, and a text without words is linked only to its exact duplicates. Repeated rows
    count as duplicates. Rows with null ids are linked as usual but never supply the ``class_id``, which is null if all
    ids in the class are null. Other columns are ignored, and empty input returns no rows.
    """

    def assign_classes() -> DataFrame:
        members, classes = _cluster_texts(
            _select_texts(documents, doc_id, text),
            forest,
            block_texts,
            (1 + forest.ratio) / 2,
        )
        class_ids = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        labelled = lookup_join(
            classes.drop("doc_id"), class_ids.hint("shuffle_hash"), ["root"], "inner"
        )
        return lookup_join(
            members, labelled.hint("shuffle_hash"), ["key"], "inner"
        ).select("doc_id", "class_id", "n_links")

    return IterationCheckpointer().advance(assign_classes, "document-classes")


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    *,
    block_texts: int = BLOCK_TEXTS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id (nulls last), unchanged, from each class of :func:`compute_jaccard_classes`."""

    def select_representatives() -> DataFrame:
        _, classes = _cluster_texts(
            _select_texts(documents, doc_id, text), forest, block_texts, forest.ratio
        )
        first = F.min(struct(col("doc_id").isNull(), "doc_id", "key")).alias("first")
        row_key = row_digest(col("first.doc_id"), col("first.key"))
        return classes.groupBy("root").agg(first).select(row_key.alias("row"))

    representative_keys = IterationCheckpointer().advance(
        select_representatives, "kept-rows"
    )
    return select_one_row_per_key(
        documents,
        row_digest(col(doc_id), digest(text_or_empty(text))),
        representative_keys,
    )
