"""Batch-encode texts to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tieout.llm.batches import (
    RaggedArray,
    hash_words,
    is_white_space,
    concat_ranges,
    iter_text_chunks,
)

# A typical word takes about 40 bytes with its ids; in a writing system without spaces, a word can be a whole paragraph.
_CACHE_BYTES = 24 << 20
_CACHE_BYTES_PER_SLOT = 12
_TEXT_BYTES_PER_BATCH = 1 << 19
_WORDS_PER_CALL = 1024
_PROBE_TEXT = "  It's A test,\tisn't it?!\nRe-run: x86_64 (École) tokenizers.\r\n\n the THE  the end "


class _TokenCache:
    """A direct-mapped cache of words and their token ids, stored contiguously. Hits are verified against the full word."""

    def __init__(self, num_slots: int) -> None:
        # Unused slots point to the first entry, which is empty and therefore never matches a word.
        self._entry_at = np.zeros(num_slots, np.int32)
        self._words = self.ids = RaggedArray.of_texts(pa.array([b""]))

    @property
    def nbytes(self) -> int:
        """The total size of all entries, in bytes."""
        return sum(buffer.nbytes for buffer in (*self._words, *self.ids))

    def entries_of(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> np.ndarray:
        """Return the entry index of each of the distinct ``words``, encoding and inserting any cache misses."""
        slots = hash_words(RaggedArray.of_texts(words))[0].values % np.uint64(
            len(self._entry_at)
        )
        entries = self._entry_at[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.to_binary().take(entries), words).to_numpy(False)
        )
        if len(misses):
            new_words = words.take(misses)
            batches = batched(
                new_words.cast(pa.large_string()).to_numpy(False), _WORDS_PER_CALL
            )
            encoded = pa.array(
                [ids for batch in batches for ids in encode(list(batch))],
                pa.large_binary(),
            )
            entries[misses] = len(self._words.offsets) - 1 + np.arange(len(misses))
            self._words = self._words.followed_by(RaggedArray.of_texts(new_words))
            self.ids = self.ids.followed_by(RaggedArray.of_texts(encoded))
            self._entry_at[slots[misses]] = entries[misses]
        return entries


class TextEncoder:
    """Encodes texts to exactly the tokenizer's ids, without added special tokens, truncation or padding.

    Tokenizing is far more expensive than a cache lookup. If the tokenizer ignores whitespace and ASCII case, and never
    merges a letter with the punctuation after it, texts are split at those boundaries and each distinct word is encoded
    once. A probe text checks whether this holds; other tokenizers fall back to encoding whole texts.

    The cache is cleared once its words and ids exceed ``memo_bytes``, which does not affect the result.
    """

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo_bytes = memo_bytes
        self._forget()
        self.by_word = self._by_word(pa.array([_PROBE_TEXT])) == self._whole(
            [_PROBE_TEXT]
        )

    @property
    def remembered_bytes(self) -> int:
        """The size of the cached words and token ids, in bytes."""
        return self._memo.nbytes

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(texts.to_pylist())
        encoded = [
            ids
            for span in iter_text_chunks(texts, _TEXT_BYTES_PER_BATCH)
            for ids in self._by_word(texts[span])
        ]
        # The tokenizer matches added tokens before splitting into words, so re-encode texts containing one in full.
        for token in self._added:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rf"\Q{token}\E")
            ).to_pylist():
                (encoded[row],) = self._whole([texts[row].as_py()])
        return encoded

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words, text_offsets = _words(RaggedArray.of_texts(pc.ascii_lower(texts)))
        dict_encoded = words.dictionary_encode()
        entries = self._memo.entries_of(dict_encoded.dictionary, self._whole)
        cached_ids = self._memo.ids
        word_idx = dict_encoded.indices.to_numpy()
        if self._memo.nbytes > self._memo_bytes:
            self._forget()
        starts = (cached_ids.offsets[entries] // 4)[word_idx]
        ends = (cached_ids.offsets[entries + 1] // 4)[word_idx]
        ids_by_word = RaggedArray.of_sizes(
            cached_ids.values.view("<u4")[concat_ranges(starts, ends - starts)],
            ends - starts,
        )
        return [
            ids.tobytes()
            for ids in RaggedArray(
                ids_by_word.values, ids_by_word.offsets[text_offsets]
            ).arrays()
        ]

    def _forget(self) -> None:
        self._memo = _TokenCache(max(1, self._memo_bytes // _CACHE_BYTES_PER_SLOT))


def _words(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split lowercased texts at whitespace and where other ASCII follows a-z. Return the words and each text's word offset."""
    data = texts.values
    is_space = is_white_space(data)
    is_letter = data - np.uint8(ord("a")) < 26
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[:-1] | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 128
    )
    is_boundary[texts.offsets] = True
    in_word = ~is_space
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = (
        np.flatnonzero(in_word & (is_boundary[1:] | np.append(is_space[1:], True))) + 1
    )
    return RaggedArray.of_sizes(
        data[in_word], ends - starts
    ).to_binary(), np.searchsorted(starts, texts.offsets)
