import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests import by_hand
from tests.compare import assert_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
)
from tickloom.llm import jaccard_join, plans
from tickloom.llm.jaccard_join import drop_near_duplicates, compute_jaccard_classes
from tickloom.llm.lsh_forest import Block, LshForest, Tries, find_links


def compute_reference_classes(rows):
    """Cluster near duplicates by comparing all pairs that share a shingle. A text with no words is its own shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5]) or text or ""
                for start in range(max(1, len(words) - 4))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    link_counts = Counter()
    components = [{i} for i in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    class_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, class_ids[i], link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    ]


def make_word_sequence(prefix, start, count):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_duplicate_links_and_classes_match_brute_force_join(spark, sample_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in by_hand.rows(sample_corpus, "documents")
    ]
    assert_rows(
        plans.near_duplicate_classes(spark, sample_corpus),
        compute_reference_classes(rows),
    )


def test_finds_all_links_across_blocks_and_batches_for_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCKS_PER_LOT", 3)
    rng = random.Random(0)
    texts = [
        apply_random_edits(rng, make_word_sequence("crowd", 0, 200), rng.randint(0, 5))
        for _ in range(150)
    ]
    texts += [make_word_sequence("chain", 7 * step, 100) for step in range(40)]
    texts += [
        f"{make_word_sequence('passage', 0, 60)} {make_word_sequence(f'own{i}x', 0, rng.randint(3, 25))}"
        for i in range(80)
    ]
    # Jaccard similarities of 8/10 (exactly at the threshold) and 7/9 (just below it).
    texts += [
        make_word_sequence("on", 0, 12),
        make_word_sequence("ON", 0, 14),
        make_word_sequence("below", 0, 11),
        make_word_sequence("below", 0, 13),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = compute_reference_classes(rows)
    assert_rows(
        compute_jaccard_classes(documents(spark, rows), block_texts=16), expected
    )
    deduplicated_df = drop_near_duplicates(documents(spark, rows), block_texts=16)
    assert_rows(
        deduplicated_df.select("doc_id"), {(class_id,) for _, class_id, _ in expected}
    )


def test_dense_near_duplicate_cluster_needs_no_tiled_comparisons(spark, monkeypatch):
    member_counts = []
    original_tile_links = jaccard_join._tile_links

    def tile_links_spy(anchored, members, forest):
        member_counts.append(members.count())
        return original_tile_links(anchored, members, forest)

    monkeypatch.setattr(jaccard_join, "_tile_links", tile_links_spy)
    rows = [
        (doc_id, f"{make_word_sequence('same', 0, 100)} {doc_id}")
        for doc_id in range(1000)
    ]
    assert_rows(
        compute_jaccard_classes(documents(spark, rows)),
        [(doc_id, 0, 999) for doc_id in range(1000)],
    )
    assert member_counts == [0]


def test_clusters_edge_case_rows_and_keeps_one_per_class(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT[:-50_000], LONG_TEXT[:500_000]], 10
        ),
        (13, "one"),
        (5, "ONE "),
    ]
    rows += [(None, "one"), (None, "no id"), (None, "no id"), (13, "id used twice")]
    assert_rows(
        compute_jaccard_classes(documents(spark, rows)), compute_reference_classes(rows)
    )
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [5, 10, 12, 13, 14, 15, 16, 17, 18, 20, None]
    )
    assert {(row.doc_id, row.text) for row in deduplicated_rows} <= set(rows)
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert compute_jaccard_classes(documents(spark, [])).isEmpty()


def test_lsh_prefix_collision_rate_at_threshold_matches_theory():
    forest = LshForest()
    texts = [
        make_word_sequence(f"p{pair}x", start, 49)
        for pair in range(2000)
        for start in (0, 5)
    ]
    signatures = np.frombuffer(
        b"".join(forest.signatures(pa.array(texts)).to_pylist()), np.uint8
    ).reshape(2000, 2, 32, 8)
    prefix_matches = np.logical_and.accumulate(
        signatures[:, 0] == signatures[:, 1], axis=2
    )
    assert np.allclose(
        prefix_matches.mean(axis=(0, 1)), 0.8 ** np.arange(1, 9), atol=0.01
    )
    assert (
        forest.safe_prefix == 6 and prefix_matches[:, :, 5].any(axis=1).mean() >= 0.999
    )


@pytest.mark.parametrize("prefix", [1, 2, 3])
def test_trie_lookup_matches_brute_force_prefix_comparison(prefix):
    signatures = np.random.default_rng(0).choice(np.uint8([0, 1, 255]), (30, 2, 3))
    expected = (
        (signatures[:10, None, :, :prefix] == signatures[None, 10:, :, :prefix])
        .all(axis=3)
        .any(axis=2)
    )
    assert np.array_equal(
        Tries(signatures[10:]).matches(signatures[:10], prefix), expected
    )


@pytest.mark.parametrize(("shift", "finds_the_stray"), [(0, False), (1, True)])
def test_search_tries_shorter_prefixes_only_when_links_are_near_threshold(
    shift, finds_the_stray
):
    def make_block(signatures, starts):
        return Block(
            signatures,
            np.add.outer(starts, np.arange(9)).ravel(),
            9 * np.arange(len(starts) + 1),
        )

    signatures = np.zeros((9, 32, 8), np.uint8)
    signatures[-1, :, 5:] = 1
    link_matrix = find_links(
        LshForest(),
        make_block(signatures[:1], [0]),
        make_block(signatures, [shift] * 9),
    )
    assert link_matrix.tolist() == [[True] * 8 + [finds_the_stray]]
