"""Pack tokenised documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k such pieces fit in a sequence, and a class-k sequence is closed at its k-th piece. The
algorithm is online and needs only one open sequence per class, so each task packs its own partition and tokens are
never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.batches import split_batches
from tieout.llm.corpus import sanitize_text
from tieout.llm.scaling import map_batches
from tieout.llm.tokenizing import TextEncoder

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCES_SCHEMA = pa.schema(
    {"token_ids": pa.binary(), "n_tokens": pa.int64(), "pieces": pa.list_(_PIECE_TYPE)}
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicPacker:
    """Online bin packer that holds the open sequences of one task.

    A class-k piece occupies a whole slot of ``capacity // k`` tokens. A piece that would leave more than ``slack``
    tokens unused is split to exactly fill the next smaller slot, and the remainder is placed in the same way.
    """

    def __init__(self, capacity: int, slack: int) -> None:
        self._capacity, self._slack = capacity, slack
        # Beyond k = 12, adjacent classes barely differ in slot size, and each would only add another open sequence.
        size_classes = [
            *range(1, 13),
            24,
            *(1 << power for power in range(4, capacity.bit_length())),
        ]
        self._slots = sorted({capacity // k for k in size_classes} - {0})
        self._open: dict[int, list[Piece]] = {slot: [] for slot in self._slots}

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Add a document and yield any sequences it completes."""
        n_tokens, start = len(ids) // ID_BYTES, 0
        while start < n_tokens:
            max_length = min(n_tokens - start, self._capacity)
            slot_index = bisect_left(self._slots, max_length)
            should_split = (
                slot_index > 0 and self._slots[slot_index] - max_length > self._slack
            )
            slot = self._slots[slot_index - 1 if should_split else slot_index]
            end = start + min(slot, max_length)
            self._open[slot].append(
                Piece(
                    doc_id,
                    start,
                    end - start,
                    n_tokens,
                    ids[start * ID_BYTES : end * ID_BYTES],
                )
            )
            if len(self._open[slot]) == self._capacity // slot:
                yield self._open[slot]
                self._open[slot] = []
            start = end

    def finish(self) -> list[list[Piece]]:
        """Repack the pieces of the remaining open sequences using first-fit decreasing."""
        sequences: list[list[Piece]] = []
        free_space: list[int] = []
        for piece in sorted(
            (piece for pending in self._open.values() for piece in pending),
            key=lambda p: -p.length,
        ):
            index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        return sequences


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    slack: int = 32,
) -> DataFrame:
    """Return one row per training sequence with ``sequence_id``, ``token_ids``, ``n_tokens`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly one piece.
    ``token_ids`` holds little-endian uint32 values, padded to ``capacity`` unless ``n_tokens`` is a power of two. A
    piece records its ``doc_id``, its ``start`` and ``length`` within a document of ``doc_tokens`` tokens, and its
    ``offset`` in the sequence. Increase ``slack`` for fewer splits and more padding; at ``capacity``, only documents
    longer than a sequence are split.

    Packing depends on row order within partitions. Read ``docs`` from a table, or sort within partitions, so that task
    retries are deterministic. ``tokenizer_file`` is read on the driver.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including rows with a null or duplicate
    ``doc_id``. Other columns are not read.
    """
    # Workers reuse their copy of a broadcast across tasks, so the encoder stored in it and its word cache are reused.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    end_bytes, pad_bytes = (
        token.to_bytes(ID_BYTES, "little") for token in (end_id, pad_id)
    )

    def to_row(pieces: list[Piece]) -> dict:
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        padding = pad_bytes * (0 if length.bit_count() == 1 else capacity - length)
        layout = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        return {
            "token_ids": b"".join([*(piece.ids for piece in pieces), padding]),
            "n_tokens": length,
            "pieces": layout,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        packer = HarmonicPacker(capacity, slack)
        for chunk in split_batches(batches):
            encoded = zip(
                chunk["doc_id"].to_pylist(), state["encoder"].encode(chunk["text"])
            )
            rows = [
                to_row(pieces)
                for doc_id, ids in encoded
                for pieces in packer.add(doc_id, ids + end_bytes)
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [to_row(pieces) for pieces in packer.finish()], _SEQUENCES_SCHEMA
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = map_batches(texts, pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA))
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_sequences`` into one row per piece, with its ``sequence_id`` and token ``ids``."""
    ids_expr = f"substring(token_ids, int(`offset` * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    pieces = sequences.selectExpr("sequence_id", "token_ids", "inline(pieces)")
    return pieces.selectExpr("*", f"{ids_expr} AS ids").drop("token_ids")
