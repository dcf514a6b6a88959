"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose
from tieout.llm import queries, statements
from tieout.llm.corpus import TABLE_SCHEMAS


def write_corpus(spark, data_dir, **rows_by_table):
    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_lines, statements.REPEATED_LINES_SQL),
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
    ],
    ids=["repeated_lines", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    db = duckdb.connect()
    db.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = query(spark, sample_dir)
    expected = db.sql(sql)
    assert result_df.columns == expected.columns and sorted(
        result_df.collect()
    ) == sorted(expected.fetchall())


def test_personal_data_lists_spans_by_kind_and_hashes_only_plain_spans(spark, tmp_path):
    # The addresses are synthetic.
    text = "10.0.0.1 b(at)example.org a@example.org"
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(1, text, None, None, None), (2, None, None, None, None)],
    )
    plain_spans_hash = sha256(b"email:26:39,ip:0:8").hexdigest()
    assert sorted(queries.personal_data(spark, data_dir).collect()) == [
        (1, 1, 1, 0, 0, plain_spans_hash, "email:9:25,email:26:39,ip:0:8", 1),
        (2, 0, 0, 0, 0, sha256().hexdigest(), "", 0),
    ]


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    footer = "Tolin gamur sido venka plonu."
    texts = [f"{random_prose(rng, rng.randint(20, 40))}\n{footer}" for _ in range(120)]
    spam_ids = set(range(5, 120, 5))
    # Add synthetic spam and one near-duplicate.
    texts = [
        "BUY NOW!! " * (40 + doc_id) if doc_id in spam_ids else text
        for doc_id, text in enumerate(texts)
    ] + [f"Ba {texts[1]}"]
    documents = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id not in spam_ids), 0) for doc_id in range(120)]
    data_dir = write_corpus(spark, tmp_path, documents=documents, labels=labels)

    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, cleaned, deduplicated, mixed = (df.collect() for df in stage_dfs)
    assert (
        {row.doc_id for row in filtered}
        == {row.doc_id for row in cleaned}
        == set(range(121)) - spam_ids
    )
    assert [row.doc_id for row in cleaned if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert (
        set(deduplicated) == {row for row in cleaned if row.doc_id != 120} >= set(mixed)
    )
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.05)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, tmp_path, stage
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    colliding_columns = (
        "score",
        "n_lines",
        "others",
        "version",
        "copies",
        "label",
        "size",
        "a.b",
    )
    docs_df = spark.createDataFrame(rows, TABLE_SCHEMAS["documents"]).withColumns(
        {name: lit("mine") for name in colliding_columns}
    )
    result_df = stage(
        spark, docs_df, write_corpus(spark, tmp_path, labels=[(4, 1, None)])
    )
    assert result_df.dtypes == docs_df.dtypes
    assert {row[5:] for row in result_df.collect()} == {
        ("mine",) * len(colliding_columns)
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], labels=[])
        ).count()
        == 0
    )
