"""Vectorized helpers for processing batches of text directly on Arrow buffers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Peak memory is tens of times the input size, so tasks process text in chunks of a few megabytes.
CHUNK_BYTES = 1 << 21

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list column, which must not contain nulls."""
        combined = lists.combine_chunks()
        return cls.of_sizes(
            combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of an Arrow string column, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def arrays(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within the row."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows.arrays():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        return RaggedArray(
            sorted_rows.values[run_offsets[:-1]],
            np.searchsorted(run_offsets, self.offsets),
        ), np.diff(run_offsets)

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Return a new ragged array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary column without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def spans(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes total at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` totaling at most ``max_bytes`` each. An oversized text gets its own slice."""
    return spans(RaggedArray.of_texts(texts).sizes, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of their ``text`` column to ``max_bytes``, keeping rows intact."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["text"], max_bytes)
    )


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def hash_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split each text on whitespace and return the words' 64-bit hashes, in order, and their lengths in bytes."""
    data = texts.values
    is_word_byte = ~is_white_space(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1

    # Read each word in 8-byte blocks, and hash each block with its distance from the end of the word.
    uint64_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    block_counts = (ends - starts + 7) // 8
    cum_block_counts = np.cumsum(block_counts)
    block_offsets = 8 * np.arange(block_counts.sum()) + np.repeat(
        starts - 8 * (cum_block_counts - block_counts), block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    prefix_sums = np.cumsum(
        mix64(
            mix64(
                uint64_windows[block_offsets]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            + remaining_bytes.view(np.uint64)
        )
    )
    hashes = np.diff(prefix_sums[cum_block_counts - 1], prepend=np.uint64(0))
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), ends - starts


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return a 64-bit hash per shingle of ``width`` words. Shorter texts yield one shingle, and empty texts none."""
    word_counts = words.sizes
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded_words = np.zeros(
        len(words.values) + (width - 1) * (len(word_counts) + 1), np.uint64
    )
    padded_words[concat_ranges(starts, word_counts)] = words.values
    rolling_hashes = np.zeros(len(padded_words) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIERS[1]
        rolling_hashes += padded_words[offset : offset + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return RaggedArray.of_sizes(
        rolling_hashes[concat_ranges(starts, shingle_counts)].view(np.int64),
        shingle_counts,
    )
