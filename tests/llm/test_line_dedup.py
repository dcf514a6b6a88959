"""Tests for line-level deduplication and the persistent line index."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    make_docs_df_with_ids,
)
from tieout.llm.line_dedup import LineIndex, drop_repeated_lines


def reference_line_dedup(texts):
    first_doc_by_key, rows = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\v\f\r")) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return rows


def pages():
    rng = random.Random(5)
    line_pool = [
        "",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "Share this page",
        " SHARE this page\r",
        "share  this page",
    ]
    line_pool += [f"line number {number}" for number in range(150)]
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(150)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_line_in_smallest_doc_id_regardless_of_batch_count(spark, batches):
    texts = pages()
    deduped_df = drop_repeated_lines(
        make_docs_df(spark, texts),
        LineIndex(spark, fan_in=2, buckets=3),
        batches=batches,
    )
    assert sorted(deduped_df.collect()) == reference_line_dedup(texts)


def test_reopened_index_retains_state_compacts_and_replays_idempotently(
    spark, tmp_path
):
    def ingest(doc_id, text):
        index = LineIndex(spark, f"{tmp_path}/it's an index", fan_in=2, buckets=2)
        return (
            drop_repeated_lines(
                make_docs_df_with_ids(spark, [(doc_id, text)]), index, batches=1
            )
            .first()
            .text,
            index,
        )

    assert ingest(9, "the first long line")[0] == "the first long line"
    assert (
        ingest(3, "the first long line\nthe second long line")[0]
        == "the second long line"
    )
    assert (
        ingest(3, "the first long line\nthe second long line")[0]
        == "the second long line"
    )
    text, index = ingest(1, "the second long line\nshort\nthe first long line")
    assert text == "short"
    assert (
        list(map(len, index.levels)) == [0, 0, 1] and len(index.obsolete_folders()) == 6
    )


def test_handles_null_and_duplicate_ids_long_docs_and_column_collisions(
    spark, without_broadcasts
):
    line = "a line that is shared"
    rows = [
        (1, f"{line}\n{line}"),
        (2, f"x\n{line}"),
        (2, f"{line}\ny"),
        (2, f"{line}\ny"),
        (None, line),
    ]
    docs = make_docs_df_with_ids(spark, [*rows, (3, f"{line}\n" * 100_000)])
    input_df = docs.withColumns(
        {name: lit("mine") for name in ("version", "numbers", "n_lines")}
    )
    deduped_df = drop_repeated_lines(input_df, batches=1)
    assert deduped_df.columns == [*input_df.columns, "n_dropped"]
    assert sorted(
        (row.text, row.n_dropped, row.version) for row in deduped_df.collect()
    ) == [
        (text, n_dropped, "mine")
        for text, n_dropped in [
            ("", 100_000),
            (line, 0),
            (f"{line}\n{line}", 0),
            ("x", 1),
            ("y", 1),
            ("y", 1),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_docs_df(spark, [])).count() == 0
