"""Tests for exact deduplication and Misra-Gries heavy-hitter detection."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_docs_df_with_ids,
    split_words,
)
from tieout.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    misra_gries,
)


def skewed_texts():
    rng = random.Random(3)
    hot_texts = [
        rng.choice(["page not found", "page  not\tfound", "pagenot found\n\n"])
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Page not found",
        *hot_texts,
        *(f"text {rng.randrange(300)}" for _ in range(400)),
    ]
    rng.shuffle(texts)
    return texts


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text.encode()).digest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("counters", [1, 5, 999])
def test_keeps_longest_text_then_smallest_id_regardless_of_heavy_hitters(
    spark, counters
):
    texts = skewed_texts()
    assert sorted(
        exact_duplicate_groups(make_docs_df(spark, texts), counters=counters).collect()
    ) == reference_duplicate_groups(texts)


def test_drop_exact_duplicates_keeps_canonical_rows_and_preserves_columns(
    spark, without_broadcasts
):
    texts = skewed_texts()
    docs = make_docs_df(spark, texts).select(
        lit("mine").alias("digest"), "*", lit(0).alias("keep_id")
    )
    deduped_df = drop_exact_duplicates(docs, counters=5)
    assert sorted(deduped_df.collect()) == [
        ("mine", row[0], texts[row[0]], 0)
        for row in reference_duplicate_groups(texts)
        if row[3]
    ]


def test_duplicate_rows_share_keep_flag_and_null_ids_bypass_dedup(spark):
    docs = make_docs_df_with_ids(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a ")])
    group_rows = exact_duplicate_groups(docs).drop("digest").collect()
    assert sorted(group_rows) == [(1, 1, 3, True)] * 2 + [(2, 1, 3, False)]
    assert Counter(row.doc_id for row in drop_exact_duplicates(docs).collect()) == {
        1: 2,
        None: 1,
    }
    assert exact_duplicate_groups(docs.limit(0)).count() == 0


def test_merged_misra_gries_summary_respects_size_and_error_bounds(spark):
    rng = random.Random(4)
    items = [
        (rng.randrange(600), str(int(rng.paretovariate(0.7)))) for _ in range(20_000)
    ]
    summary = dict(
        misra_gries(
            spark.createDataFrame(items, "block int, digest string"), 600, counters=9
        ).collect()
    )
    assert 0 < len(summary) <= 9
    for digest, count in Counter(digest for _, digest in items).items():
        assert count - len(items) / 10 <= summary.get(digest, 0) <= count
