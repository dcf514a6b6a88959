"""Tests for the sorts, shuffles and intermediate writes in each job's query plans. All rows are synthetic."""

import gzip
import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id, year

from tests.builders import row_multiset
from tests.compare import assert_matches_sql
from tieout.incremental.next_month import ClosedMonthStore
from tieout.learning.anomalies import journal_anomaly_scores
from tieout.operators import spread
from tieout.operators.lookup import BROADCAST_LIMIT_SETTING
from tieout.plans import jobs, stages
from tieout.plans.close import Close
from tieout.schemas import REVALUED_LEDGER_COLUMNS
from tieout.sources.sinks import Output
from tieout.statements import build_statement
from tieout.streaming.resent_documents import ResentDocumentStream

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def steps(spark):
    """Yield a list that is filled on exit with the description of every plan node executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plan_nodes = []

    def get_latest_execution_id() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    yield plan_nodes
    for execution_id in range(start_id, get_latest_execution_id()):
        if status_store.execution(execution_id).isDefined():
            nodes = status_store.planGraph(execution_id).allNodes()
            plan_nodes += [nodes.apply(index).desc() for index in range(nodes.size())]


def count(plan_nodes: list[str], pattern: str) -> int:
    return sum(bool(re.search(pattern, node)) for node in plan_nodes)


def test_lines_are_shuffled_once_before_revaluation(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(spread, "_MAX_ROWS_PER_TASK", 100)
    close = Close(spark, awkward_dir)
    plan = close.revaluations._jdf.queryExecution().executedPlan().toString()
    assert re.findall(
        r"Exchange hashpartitioning\((source|unit)#\d+, (\w+)#", plan
    ) == [("unit", "slice")]
    assert spread.SkewPartitioner.of(close.posted_ledger).slices
    ledger = close.revalued_ledger.select(*REVALUED_LEDGER_COLUMNS)
    assert (
        assert_matches_sql(ledger, build_statement("revalued_ledger"), awkward_dir) > 0
    )


def test_skewed_or_null_unit_is_split_across_partitions_by_document(spark, monkeypatch):
    monkeypatch.setattr(spread, "_MAX_ROWS_PER_TASK", 1000)
    unit_expr = "CASE WHEN id < 6000 THEN 'large' WHEN id < 8000 THEN string(id DIV 40) END AS unit"
    lines = spark.range(12_000).selectExpr(unit_expr, "id DIV 4 AS document")
    partitioner = spread.SkewPartitioner.of(lines)
    partitioned_pdf = (
        partitioner.deal(partitioner.sliced(lines, "document"))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(partitioned_pdf) == 12_000
        and partitioned_pdf.groupby("task").size().max() < 3000
    )
    assert partitioned_pdf.groupby("document").task.nunique().max() == 1


def test_large_batches_emit_same_alerts_as_small_batches_without_join(
    spark, configure, sample_dir, tmp_path
):
    close = Close(spark, sample_dir)
    landing_dir = str(tmp_path / "landing")
    close.input("journal_lines").repartition(3, "line_id").write.parquet(landing_dir)
    small_stream, large_stream = (
        ResentDocumentStream(close, str(tmp_path / name)) for name in ("small", "large")
    )
    small_stream.catch_up(landing_dir, files_per_batch=1)
    configure(NO_BROADCAST_CONF)
    with steps(spark) as plan_nodes:
        large_stream.catch_up(landing_dir, files_per_batch=1)
    assert count(plan_nodes, "HashAggregate") and not count(plan_nodes, r"^\w+Join")
    assert (
        row_multiset(large_stream.read()) == row_multiset(small_stream.read())
        and not large_stream.read().isEmpty()
    )


def test_anomaly_scores_are_unchanged_by_skew_splitting_and_avoid_document_shuffle(
    spark, configure, awkward_dir, monkeypatch
):
    expected = row_multiset(journal_anomaly_scores(spark, awkward_dir))
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(spread, "_MAX_ROWS_PER_TASK", 100)
    assert spread.SkewPartitioner.of(Close(spark, awkward_dir).journal_lines).slices
    with steps(spark) as plan_nodes:
        assert (
            expected
            and row_multiset(journal_anomaly_scores(spark, awkward_dir)) == expected
        )
    assert not count(
        plan_nodes,
        r"^Exchange hashpartitioning\(unit#\d+, fiscal_year#\d+, document_number",
    )


def test_unit_ledger_and_journals_are_written_without_sorting(spark, awkward_dir):
    with steps(spark) as plan_nodes:
        jobs.unit_ledger(spark, awkward_dir)
    assert count(plan_nodes, "^WriteFiles") and not count(plan_nodes, r"^Sort \[period")


def test_lite_ledger_does_not_repeat_fx_division_in_filters(spark, awkward_dir):
    plan = (
        Close(spark, awkward_dir)
        .lite_ledger._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    division_nodes = [
        node
        for node in plan.splitlines()
        if re.search(r"try_divide\(amount_lc|amount_lc#\d+ / ", node)
    ]
    assert division_nodes and not count(division_nodes, "Filter ")


def test_checks_write_lite_ledger_without_rebalance_or_sort(
    spark, awkward_dir, tmp_path
):
    close = Close(spark, awkward_dir)
    writer = Output(spark, str(tmp_path))
    close.build("lite_ledger")
    with steps(spark) as plan_nodes:
        stages.publish_missing_tables(close, writer, "lite_ledger")
    assert count(plan_nodes, "^WriteFiles") and not count(
        plan_nodes, r"^Sort \[period|^Exchange.*REBALANCE"
    )


def scale_broadcast_limit(
    spark, configure, data_dir: str, bytes_per_unit_and_year: int
) -> None:
    """Lower the broadcast limit relative to the size of the unit dimension to simulate a much larger group."""
    unit_year_count = (
        Close(spark, data_dir)
        .scopes.rows.select("unit", year("period"))
        .distinct()
        .count()
    )
    configure(
        NO_BROADCAST_CONF
        | {BROADCAST_LIMIT_SETTING: str(unit_year_count * bytes_per_unit_and_year)}
    )


def test_journal_lines_are_not_shuffled_when_compacted_unit_dimension_exceeds_broadcast_limit(
    spark, configure, sample_dir
):
    scale_broadcast_limit(spark, configure, sample_dir, 100)
    with steps(spark) as plan_nodes:
        ledger = jobs.unit_ledger(spark, sample_dir)
    assert count(plan_nodes, "^BroadcastHashJoin.*_key_unit") and not count(
        plan_nodes, "_key_unit.*_salt"
    )
    assert assert_matches_sql(ledger, build_statement("unit_ledger"), sample_dir) > 0


def test_group_figure_currency_lookup_avoids_shuffle_when_unit_names_exceed_broadcast_limit(
    spark, configure, sample_dir
):
    scale_broadcast_limit(spark, configure, sample_dir, 64)
    close = Close(spark, sample_dir)
    plan = (
        close.group_figures_with_currency._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert close.scopes.shuffles_facts and not re.search(
        r"(?<!Broadcast)Exchange", plan
    )
    ledger = jobs.flow_translated_ledger(spark, sample_dir)
    assert (
        assert_matches_sql(
            ledger, build_statement("flow_translated_ledger"), sample_dir
        )
        > 0
    )


def test_checks_scan_parsed_line_text_only_for_revaluation(spark, awkward_dir):
    with steps(spark) as plan_nodes:
        totals = jobs.run_checks(spark, awkward_dir)
    parsed_scan_pattern = r"^FileScan parquet \[unit#"
    assert count(
        plan_nodes, parsed_scan_pattern + r"[^]]*line_text#"
    ) == 1 and not count(plan_nodes, r"^Scan ExistingRDD.*line_text#")
    assert assert_matches_sql(totals, build_statement("run_checks"), awkward_dir) > 0


def test_closed_months_are_written_without_shuffle_after_aggregation(
    spark, awkward_dir
):
    store = ClosedMonthStore(spark)
    with steps(spark) as plan_nodes:
        store.close_month(Close(spark, awkward_dir))
    assert count(plan_nodes, "^WriteFiles") and not count(
        plan_nodes, r"^Exchange hashpartitioning\(part#"
    )
    assert (
        assert_matches_sql(
            store.read(), build_statement("close_next_month"), awkward_dir
        )
        > 0
    )
