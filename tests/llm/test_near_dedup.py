"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    random_words,
    make_docs_df_with_ids,
    split_words,
)
from tieout.llm.batches import RaggedArray, hash_shingles, hash_words
from tieout.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tieout.llm.queries import near_duplicates
from tieout.llm.set_join import choose_size_boundary, find_similar_sets


def get_shingles(text, width):
    words = split_words(text)
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def brute_force_duplicate_groups(texts, width=5, similarity=0.8):
    sets = [set(get_shingles(ascii_lower(text or ""), width)) for text in texts]
    group_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= round(100 * similarity) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), group_ids[doc_id], link_counts[doc_id])
        for doc_id in range(len(sets))
    ]


def make_near_duplicate_texts():
    """Generate edit chains of varying text lengths, a large near-duplicate cluster, and texts sharing only a long passage."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "one two three"]
    for length in [*range(3, 30), 40, 60, 64, 70, 90, 300]:
        words = random_words(rng, length)
        for _ in range(6):
            texts.append(" ".join(words))
            words = rng.choice(
                [
                    words[1:],
                    words + random_words(rng, 1),
                    words[2:] + random_words(rng, 2),
                    words,
                ]
            )
    base = random_words(rng, 90)
    passage = random_words(rng, 60)
    for _ in range(120):
        position = rng.randrange(len(base))
        texts.append(
            " ".join(
                base[:position]
                + random_words(rng, rng.randint(0, 2))
                + base[position + 1 :]
            )
        )
        texts.append(" ".join(passage + random_words(rng, rng.randint(1, 40))))
    # Pages from a long template match each other directly. Pages from a short one are only connected transitively,
    # through the bare template if it is included.
    for length, with_bare in [(30, False), (9, True), (9, False)]:
        template = " ".join(random_words(rng, length))
        texts += [
            f"{template} page{length}{with_bare}{page % 6}" for page in range(8)
        ] + [template] * with_bare
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"boundary": 0, "block": 16},
        {"boundary": 20},
        {"boundary": 100, "block": 40},
    ],
)
def test_groups_and_link_counts_match_brute_force_regardless_of_tuning(spark, tuning):
    texts = make_near_duplicate_texts()
    assert sorted(
        near_duplicate_groups(make_docs_df(spark, texts), **tuning).collect()
    ) == brute_force_duplicate_groups(texts)


def test_custom_width_and_threshold_match_brute_force_without_broadcasts(
    spark, without_broadcasts
):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        make_docs_df(spark, texts), width=2, similarity=0.5, boundary=8
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 2, 0.5)


def test_no_postings_are_lost_when_shuffled_indirectly_to_many_small_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr("tieout.llm.postings._POSTINGS_PER_BUCKET", 300)
    monkeypatch.setattr("tieout.llm.postings._MAX_DIRECT_BUCKETS", 5)
    texts = make_near_duplicate_texts()
    assert sorted(
        near_duplicate_groups(make_docs_df(spark, texts)).collect()
    ) == brute_force_duplicate_groups(texts)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted(
        near_duplicates(spark, sample_dir).collect()
    ) == brute_force_duplicate_groups(texts)


def test_keeps_one_doc_per_group_with_edge_case_ids_long_texts_and_column_collisions(
    spark,
):
    rng = random.Random(2)
    long_text = " ".join(random_words(rng, 400_000))
    short_text = "a b c d e f g h"
    rows = [
        (-5, short_text),
        (-5, short_text),
        (2**62, f"{short_text} i"),
        (None, short_text),
        (7, long_text),
        (8, f"{long_text} end"),
        (9, None),
    ]
    rows += [(10, "q r s t u v w"), (11, "q r s t u v w x")]
    docs = make_docs_df_with_ids(spark, rows).select(
        lit(1).alias("component_id"), "*", lit(2).alias("size")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        (row.doc_id for row in deduped_df.select("doc_id").collect()), key=str
    ) == [-5, -5, 10, 11, 7, 9, None]


def test_counts_templated_pages_without_pairwise_comparison(spark):
    template = " ".join(random_words(random.Random(3), 30))
    pages_df = spark.range(100_000).select(
        col("id").alias("doc_id"), concat(lit(f"{template} "), "id").alias("text")
    )
    assert near_duplicate_groups(pages_df).drop("doc_id").distinct().collect() == [
        (27, 0, 99_999)
    ]


def test_clusters_with_dense_core_and_outliers_match_brute_force(spark):
    rng = random.Random(4)
    base_words = random_words(rng, 150)
    texts = []
    for original in (base_words, base_words[:138] + random_words(rng, 12)):
        for _ in range(150):
            words = list(original)
            for position in rng.sample(range(len(words)), rng.choice([1, 1, 2, 3, 5])):
                words[position] = rng.choice(["this", "that", f"edit{len(texts)}"])
            texts += [" ".join(words)] * rng.randint(1, 2)
    assert sorted(
        near_duplicate_groups(make_docs_df(spark, texts), block=24).collect()
    ) == brute_force_duplicate_groups(texts)


def test_cluster_with_edits_at_different_positions_yields_one_row_per_set(spark):
    sets_df = spark.range(20_000).selectExpr(
        "id AS set_id",
        "100L AS size",
        "2L AS copies",
        "array_except(sequence(0L, 99L), array(id % 100, id DIV 100 % 100, id DIV 10000)) AS shingles",
    )
    matches_df = find_similar_sets(sets_df, Fraction(4, 5), boundary=0)
    assert matches_df.groupBy("other", "links").count().collect() == [
        (0, 2 * 19_999, 20_000)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).count() == 0


def test_size_boundary_favors_subset_join_for_small_sets_with_long_posting_lists(spark):
    def get_boundary(doc_freq):
        rows = [(size, list(range(size)), [doc_freq] * size) for size in (10, 20, 60)]
        sets_df = spark.createDataFrame(
            rows, "size long, shingles array<long>, holders array<int>"
        )
        return choose_size_boundary(sets_df, Fraction(4, 5))

    assert [get_boundary(doc_freq) for doc_freq in (2, 1000, 1_000_000)] == [0, 20, 60]


@settings(max_examples=200)
@given(
    st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(
        hash_words(RaggedArray.of_texts(pa.array(["skipped", *texts])[1:]))[0], width
    )
    expected = [get_shingles(text, width) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, expected))
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )
