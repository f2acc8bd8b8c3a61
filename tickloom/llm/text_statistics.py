"""Document-level features that separate prose from low-quality text, transformed to be roughly Gaussian per class."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import (
    WHITE_SPACE,
    build_alphabet,
    to_code_points,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)

_CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "stop",
    "space",
    "line_end",
)
# Standard sentence punctuation. Any other character that is not a letter, digit or whitespace counts as a symbol.
_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿¡。、，？"

# Each statistic is a fraction of a text's characters or words, and its prior is its approximate value in prose.
# Rates from short texts are noisy, so they are smoothed towards the priors with pseudocounts.
_CHARACTER_RATE_PRIORS = {
    "symbol": 0.002,
    "capital": 0.02,
    "digit": 0.003,
    "stop": 0.025,
    "line_end": 0.004,
    "space": 0.16,
}
_WORD_RATE_PRIORS = {
    "short_word": 0.35,
    "long_word": 0.03,
    "doubled_word": 0.005,
    "commonest_word": 0.07,
    "used_word": 0.3,
}
_PRIOR_CHARACTER_COUNT = 60
_PRIOR_WORD_COUNT = 10
# Added before the log transform, so that a single occurrence does not weigh as much as a text full of them.
_FLOOR = 0.02

STATISTICS = (*_CHARACTER_RATE_PRIORS, *_WORD_RATE_PRIORS, "words")


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    alphabet = build_alphabet(code_points)
    class_ids = np.zeros(len(alphabet), np.uint8)
    class_ids[np.strings.isalpha(alphabet)] = _CHARACTER_CLASSES.index("letter")
    class_ids[np.strings.isupper(alphabet)] = _CHARACTER_CLASSES.index("capital")
    class_ids[np.strings.isdigit(alphabet)] = _CHARACTER_CLASSES.index("digit")
    class_ids[[ord(char) for char in _PUNCTUATION if ord(char) < len(alphabet)]] = (
        _CHARACTER_CLASSES.index("stop")
    )
    class_ids[list(WHITE_SPACE)] = _CHARACTER_CLASSES.index("space")
    class_ids[ord("\n")] = _CHARACTER_CLASSES.index("line_end")
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * len(_CHARACTER_CLASSES)
        + class_ids[code_points],
        minlength=len(texts) * len(_CHARACTER_CLASSES),
    )
    return dict(
        zip(_CHARACTER_CLASSES, counts.reshape(len(texts), len(_CHARACTER_CLASSES)).T)
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary.cast(pa.large_string())).to_numpy()[
        words.codes
    ]
    keys = offsets_to_segment_ids(words.offsets) * len(words.vocabulary) + words.codes
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    text_ids = unique_keys // max(1, len(words.vocabulary))
    max_frequencies = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_ids, frequencies)
    return {
        "words": np.diff(words.offsets),
        "short_word": sum_segments(lengths <= 3, words.offsets),
        "long_word": sum_segments(lengths >= 12, words.offsets),
        "doubled_word": sum_segments(np.diff(keys, prepend=-1) == 0, words.offsets),
        "commonest_word": max_frequencies - 1,
        "used_word": np.diff(words.offsets)
        - np.bincount(text_ids, minlength=len(texts)),
    }


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of log-transformed ``STATISTICS`` per text. Values are finite even for empty texts."""

    def smooth_rates(
        counts: dict, priors: dict, total: np.ndarray, prior_count: int
    ) -> list[np.ndarray]:
        return [
            _FLOOR + (counts[name] + prior * prior_count) / (total + prior_count)
            for name, prior in priors.items()
        ]

    char_counts = _character_counts(texts)
    word_counts = _word_counts(texts)
    columns = [
        *smooth_rates(
            char_counts,
            _CHARACTER_RATE_PRIORS,
            sum(char_counts.values()),
            _PRIOR_CHARACTER_COUNT,
        ),
        *smooth_rates(
            word_counts, _WORD_RATE_PRIORS, word_counts["words"], _PRIOR_WORD_COUNT
        ),
        word_counts["words"] + _PRIOR_WORD_COUNT,
    ]
    return np.log(np.column_stack(columns))
