"""Language-agnostic document features that distinguish prose from menus, symbol noise, all-caps text and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tieout.llm.batches import (
    RaggedArray,
    hash_shingles,
    hash_words,
    release_memory,
    iter_text_chunks,
)

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _PUNCTUATION.encode(),
    "symbols": bytes(set(string.punctuation.encode()) - set(_PUNCTUATION.encode())),
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "word_variety",
    "commonest_word",
    "repeated_triples",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Byte classes are fractions of its bytes; an empty text yields all zeros."""
    feature_chunks = [
        _compute_features(RaggedArray.of_texts(texts[span]))
        for span in iter_text_chunks(texts)
    ]
    release_memory()
    return np.concatenate([np.empty((0, len(FEATURES))), *feature_chunks])


def _compute_features(texts: RaggedArray) -> np.ndarray:
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in texts.arrays()]
    )
    words, lengths = hash_words(texts)
    vocabulary, term_freqs = words.distinct()
    trigrams = hash_shingles(words, 3)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_divide(
            np.diff(np.append(0, np.cumsum(values))[words.offsets]), words.sizes
        )

    max_term_freq = np.array(
        [
            counts.max(initial=1)
            for counts in RaggedArray(term_freqs, vocabulary.offsets).arrays()
        ]
    )
    features = {
        name: _safe_divide(byte_counts[:, list(codes)].sum(axis=1), texts.sizes)
        for name, codes in _BYTE_CLASSES.items()
    }
    features |= {
        "log_words": np.log1p(words.sizes),
        "word_length": mean_per_word(lengths),
        "short_words": mean_per_word((lengths > 1) & (lengths <= 3)),
        "word_variety": _safe_divide(np.log1p(vocabulary.sizes), np.log1p(words.sizes)),
        "commonest_word": _safe_divide(max_term_freq - 1, words.sizes),
        "repeated_triples": _safe_divide(
            trigrams.sizes - trigrams.distinct()[0].sizes, trigrams.sizes
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
