"""Vectorized conversion of Arrow text batches to flat NumPy arrays of characters or words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def get_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each, keeping working memory independent of the batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, limit)


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in get_text_slices(texts, limit)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened UTF-8 bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and per-text offsets. ``texts`` must not contain nulls."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Return all characters up to the highest given code point, for building lookup tables indexed by code point."""
    return np.arange(
        max(128, int(code_points.max(initial=0)) + 1), dtype=np.uint32
    ).view("U1")


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def _find_word_bounds(
    data: bytes, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each separator-delimited word. Words never cross text boundaries."""
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> EncodedWords:
    """Lowercase ASCII letters, split on the given ASCII separators and dictionary-encode the words."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    starts, lengths = _find_word_bounds(data := data.tobytes(), offsets, separators)
    word_bytes = np.frombuffer(data.translate(None, separators), np.uint8)
    words = make_binary_array(word_bytes, sizes_to_offsets(lengths)).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased, whitespace-delimited word, and the per-text word offsets."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    starts, lengths = _find_word_bounds(data := data.tobytes(), offsets, WHITE_SPACE)
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return uint64_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
            np.uint64
        )

    hashes = splitmix64(
        read_chunks(starts, lengths) ^ lengths.view(np.uint64) * GOLDEN_RATIO
    )
    pending = np.flatnonzero(lengths > 8)
    for bytes_read in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ read_chunks(starts[pending] + bytes_read, lengths[pending] - bytes_read)
        )
        pending = pending[lengths[pending] > bytes_read + 8]
    for word_idx in pending:
        hashes[word_idx] = xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.searchsorted(starts, offsets)
