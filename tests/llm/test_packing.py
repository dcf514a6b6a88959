"""Tests for sequence packing: each document's token IDs must be recoverable from the packed sequences."""

import os
import random
import zlib
from array import array
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_physical_plan,
    random_prose,
    make_docs_df_with_ids,
)
from tieout.llm.packing import HarmonicPacker, pack_sequences, explode_pieces
from tieout.llm.queries import packed_pieces
from tieout.llm.tokenizing import TextEncoder

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aStre'.,<|1é \n\x1c\x85\u00a0\u0301\u0338İΣ😀\x00",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name=BY_WORD):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name, **options):
    return TextEncoder(Path(tokenizer_file(name)).read_text("utf-8"), **options)


def encode_token_ids(text, name=BY_WORD, end=(1,)):
    return array(
        "I", [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, *end]
    ).tobytes()


def test_per_word_encoding_requires_whitespace_insensitive_tokenizer():
    assert encoder(BY_WORD).by_word and not encoder(BY_BYTE).by_word


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encoder(BY_WORD).encode(pa.array(texts)) == [
        encode_token_ids(text, end=()) for text in texts
    ]


def test_cache_collisions_and_evictions_do_not_change_token_ids():
    rng = random.Random(5)
    small_cache_encoder = encoder(BY_WORD, memo_bytes=2000)
    for text in (random_prose(rng, 1) for _ in range(300)):
        assert small_cache_encoder.encode(pa.array([text, ""])) == [
            encode_token_ids(text, end=()),
            b"",
        ]
    assert small_cache_encoder.by_word


def test_cache_size_stays_bounded_for_texts_without_spaces():
    rng, max_cache_bytes = random.Random(6), 50_000
    bounded_encoder = encoder(BY_WORD, memo_bytes=max_cache_bytes)
    # Synthetic text made of random CJK ideographs.
    for text in (
        "".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=300))) for _ in range(100)
    ):
        assert bounded_encoder.encode(pa.array([text])) == [
            encode_token_ids(text, end=())
        ]
        assert bounded_encoder.remembered_bytes <= max_cache_bytes


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_every_token_is_packed_into_exactly_one_piece(spark, name):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 3000),
        *(random_prose(rng, rng.randint(1, 30)) for _ in range(200)),
    ]
    docs_df = make_docs_df(spark, texts).withColumn("pieces", lit(0))
    packed_df = pack_sequences(docs_df, tokenizer_file(name), capacity=256, slack=4)
    assert "Exchange" not in get_physical_plan(packed_df)

    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        lengths = [piece.length for piece in row.pieces]
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == list(
            accumulate(lengths, initial=0)
        )
        assert len(row.token_ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 256
        )
        assert row.n_tokens <= 256 and not any(row.token_ids[4 * row.n_tokens :])

    reconstructed = defaultdict(bytes)
    for piece in explode_pieces(packed_df).orderBy("start").collect():
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: encode_token_ids(text, name) for doc_id, text in enumerate(texts)
    }


def test_harmonic_packer_closes_class_k_sequence_after_k_pieces():
    packer = HarmonicPacker(capacity=120, slack=120)
    lengths = [35, 50, 61, 40, 60, 31, 130]
    sequences = [
        pieces for length in lengths for pieces in packer.add(0, bytes(4 * length))
    ] + packer.finish()
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [61],
        [50, 60],
        [35, 40, 31],
        [120],
        [10],
    ]


def test_packing_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = make_docs_df_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")])
    assert [
        piece.length
        for piece in explode_pieces(pack_sequences(docs_df, tokenizer_file())).collect()
    ] == [2, 2, 2]
    assert pack_sequences(docs_df.filter("doc_id = 5"), tokenizer_file()).count() == 0


def test_packed_pieces_covers_sample_with_low_padding(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {doc["doc_id"]: encode_token_ids(doc["text"]) for doc in docs}
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][
                4 * piece.start : 4 * (piece.start + piece.length)
            ]
        )
        assert 4 * piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
