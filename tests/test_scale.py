"""Tests for physical plans and for large-input code paths, which are forced here on small inputs."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, rank

from tests.builders import row_multiset, make_df
from tests.compare import assert_matches_sql
from tieout.catalog import JOBS
from tieout.operators import components
from tieout.operators.lookup import BROADCAST_LIMIT_SETTING
from tieout.operators.ranking import rank_within_group, exclusive_running_total
from tieout.plans.close import Close
from tieout.reports.audit import monetary_unit_sample
from tieout.runtime import get_checkpoint_dir
from tieout.schemas import MAPPED_JOURNAL_COLUMNS
from tieout.sources.sinks import Output
from tieout.statements import build_statement

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def scans(spark):
    """Yield a list that is populated on exit with the columns of every file scan executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scanned_columns = []

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_last_execution_id()
    yield scanned_columns
    for execution_id in range(start_id, get_last_execution_id()):
        if status_store.execution(execution_id).isDefined():
            nodes = status_store.planGraph(execution_id).allNodes()
            descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
            scanned_columns += [
                columns
                for text in descriptions
                for columns in re.findall(r"^FileScan \w+ \[(.*?)\]", text)
            ]


@pytest.mark.parametrize(
    "name",
    [
        "mapped_journals",
        "lite_ledger",
        "reversal_chains",
        "intercompany_document_matching",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, configure, awkward_dir, name
):
    configure(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    assert (
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), build_statement(name), awkward_dir
        )
        > 0
    )


def test_broadcasts_respect_size_limit(spark, configure, awkward_dir):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in get_physical_plan(
        Close(spark, awkward_dir).revalued_ledger
    )


def test_translated_ledger_plan_has_no_shuffle(spark, awkward_dir):
    plan = get_physical_plan(Close(spark, awkward_dir).translated_ledger)
    assert not re.search(r"(?<!Broadcast)Exchange", plan)


def test_ledger_plan_has_no_python_udfs_non_equi_joins_or_single_partition(
    spark, awkward_dir
):
    plan = get_physical_plan(Close(spark, awkward_dir).revalued_ledger)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_journal_scan_prunes_unused_columns(spark, awkward_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(JOBS["unbalanced_documents"](spark, awkward_dir)),
    )
    required_columns = {
        "file_path",
        "company_code",
        "amount_local",
        "posting_date",
        "document_number",
    }
    assert set(re.findall(r"(\w+)#", scanned_columns)) == required_columns


@pytest.mark.parametrize("year", [2024, 2025])
def test_year_filter_is_pushed_down_without_losing_lines(
    spark, awkward_dir, sample_dir, year
):
    for data_dir in (awkward_dir, sample_dir):
        full_close = Close(spark, data_dir)
        lines = full_close.of_years([year]).journal_lines
        assert re.search(
            rf"PushedFilters: \[[^]]*StringContains\(posting_date,{year}\)",
            get_physical_plan(lines),
        )
        assert row_multiset(lines, "line_id") == row_multiset(
            full_close.journal_lines.where(F.year("period") == year), "line_id"
        )


def test_distributed_rank_matches_window_rank(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = Random(1)
    rows = [
        (rng.choice([None] * 6 + ["a", "b", "c"]), rng.randint(0, 200))
        for _ in range(2000)
    ]
    df = make_df(spark, "unit amount", rows)
    order_by = [desc("amount")]
    expected = df.withColumn(
        "rank", rank().over(Window.partitionBy("unit").orderBy(*order_by))
    )
    assert row_multiset(
        rank_within_group(df, ["unit"], order_by, "rank")
    ) == row_multiset(expected)


def test_audit_sample_is_independent_of_block_size(spark, sample_dir):
    sample = monetary_unit_sample(
        Close(spark, sample_dir).journal_lines, 25, block_bits=2
    )
    assert_matches_sql(sample, build_statement("audit_sample"), sample_dir)
    assert set(
        row_multiset(
            sample.groupBy("unit", "fiscal_year").agg(F.sum("n_hits").alias("n")), "n"
        )
    ) == {(25,)}


def test_connected_components_converge_in_few_iterations_on_chains_stars_and_cycles(
    spark, configure, monkeypatch
):
    configure(
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    )
    chain = Random(2).sample([f"c{i}" for i in range(1500)], 1500)
    star = [f"s{i}" for i in range(700)]
    cycle = ["x", "y", "z"]
    edges = [
        (2024, *pair)
        for pair in [*zip(chain, chain[1:]), *zip(cycle, [*cycle[1:], cycle[0]])]
    ]
    edges += [(2024, star[0], leaf) for leaf in star] + [
        (2025, "x", chain[0]),
        (2025, chain[0], "x"),
    ]

    checkpoint_calls = []
    original_checkpoint = components.checkpoint
    monkeypatch.setattr(
        components,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or original_checkpoint(df),
    )
    edges_df = make_df(spark, "fiscal_year node other", edges)
    labels = components.connected_components(edges_df, ["fiscal_year"], chunk_size=1)
    groups = (
        labels.groupBy("fiscal_year", "component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert Counter((row.fiscal_year, *sorted(row.nodes)) for row in groups) == Counter(
        [
            *((2024, *sorted(nodes)) for nodes in (chain, star, cycle)),
            (2025, chain[0], "x"),
        ]
    )
    assert 2 < len(checkpoint_calls) <= 2 * 15


@pytest.mark.parametrize(
    "name",
    [
        "scan_raw_export_files",
        "scan_package_files",
        "scan_journal_files",
        "convert_export_folder",
    ],
)
def test_file_bytes_are_scanned_once(spark, sample_dir, name):
    with scans(spark) as scanned_columns:
        JOBS[name](spark, sample_dir).count()
    assert sum("file_bytes" in columns for columns in scanned_columns) == 1


def test_lite_ledger_parses_raw_journals_once(spark, awkward_dir):
    with scans(spark) as scanned_columns:
        JOBS["lite_ledger"](spark, awkward_dir)
    assert sum("amount_local" in columns for columns in scanned_columns) == 1


def test_unit_dimension_over_broadcast_limit_is_compacted_to_avoid_shuffle(
    spark, configure, sample_dir
):
    size_bytes = sum(Close(spark, sample_dir).scopes.column_bytes.values())
    configure(NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: str(size_bytes // 4)})
    close = Close(spark, sample_dir)
    assert not close.scopes.fits_broadcast and not re.search(
        r"(?<!Broadcast)Exchange", get_physical_plan(close.mapped_journals)
    )
    assert_matches_sql(
        close.mapped_journals.select(*MAPPED_JOURNAL_COLUMNS),
        build_statement("mapped_journals"),
        sample_dir,
    )


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["small lookups", "large lookups"]
)
def test_files_per_month_do_not_grow_with_shuffle_partitions(
    spark, configure, awkward_dir, tmp_path, limits
):
    configure(NO_COALESCE_CONF | limits | {"spark.sql.shuffle.partitions": "16"})
    close = Close(spark, awkward_dir)
    union_branches_by_table = {
        "mapped_journals": 1,
        "unit_ledger": 2,
        "revalued_ledger": 4,
        "flow_translated_ledger": 3,
    }
    for table, num_branches in union_branches_by_table.items():
        output_files = close.publish(table, Output(spark, str(tmp_path))).inputFiles()
        assert (
            max(Counter(Path(file).parent for file in output_files).values())
            <= num_branches
        )


def test_distributed_running_total_matches_window_sum(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(2000).selectExpr(
        "id", "if(id % 3 = 0, 'a', NULL) AS unit", "id % 7 AS size"
    )
    expected = df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("unit").orderBy("id")) - col("size"),
    )
    assert row_multiset(
        exclusive_running_total(df, ["unit"], ["id"], "size", "before")
    ) == row_multiset(expected)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
