import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import packed, shards
from tickloom.llm.batches import chunk_by_size, hash_words, split_words

DETERMINISTIC_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
NUMBERS = st.one_of(
    st.integers(0, 3),
    st.integers(packed.LARGE - 1, packed.LARGE + 1),
    st.integers(0, 2**63 - 1),
)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aBÄ \n\x00\u00a0😀", max_size=8), min_size=1, max_size=6))
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        [words.vocabulary[code].as_py() for code in codes]
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert actual == [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]


def test_word_hashes_are_equal_iff_words_are_equal():
    stems = [
        char * length
        for char in "aA\x00"
        for length in (1, 2, 7, 8, 9, 16, 63, 64, 65, 500)
    ]
    texts = pa.array(["", *stems, " ".join(f"{stem}b\tb{stem}" for stem in stems), " "])
    (hashes, offsets), words = hash_words(texts), split_words(texts)
    assert np.array_equal(offsets, words.offsets)
    assert np.array_equal(
        np.equal.outer(hashes, hashes), np.equal.outer(words.codes, words.codes)
    )


def test_chunks_cover_all_elements_and_only_singletons_exceed_size_limit():
    assert list(chunk_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.tuples(NUMBERS, NUMBERS, st.integers(-(2**63), 2**63 - 1)), max_size=30
    ),
    st.booleans(),
)
def test_pack_unpack_round_trip_is_lossless(rows, presort):
    columns = np.array(sorted(rows) if presort else rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(packed.unpack(packed.pack(columns)), columns)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS, NUMBERS), max_size=30))
def test_radix_argsort_is_stable(rows):
    columns = np.array(rows, np.int64).reshape(-1, 4).T.copy()
    assert packed.radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_sum_chunks_preserves_totals_across_intermediate_merges(monkeypatch):
    monkeypatch.setattr(shards, "_ROWS_PER_MERGE", 2)
    chunks = [np.array([[i % 3, 7], [1, i]]) for i in range(10)]
    assert np.array_equal(shards.sum_chunks(chunks, 1), [[0, 1, 2, 7], [4, 3, 3, 45]])
