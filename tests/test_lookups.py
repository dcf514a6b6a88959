"""Tests for the unit dimension, account map and FX rate lookups, and their joins to fact tables."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    make_df,
    make_input_df,
    scope_line,
)
from tieout.operators.accounts import current_account_map
from tieout.operators.currency import prepare_rates
from tieout.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    deduplicate_dropping_conflicts,
    find_duplicate_keys,
)
from tieout.operators.scopes import complete_scopes


def test_fallback_units_are_added_to_months_where_missing(spark):
    scopes = complete_scopes(
        make_input_df(
            spark,
            "scope_lines",
            [scope_line("3001", JAN), scope_line("3001", FEB), scope_line("3002", FEB)],
        ),
        make_input_df(spark, "extra_units", [("3002",), ("3003",)]),
        make_input_df(spark, "company_currencies", [("3002", "GBP")]),
        make_input_df(spark, "scope_aliases", [("GRP-NORTH", "NORTH")]),
    )
    assert row_multiset(scopes, "unit period scope currency") == Counter(
        [
            ("3001", JAN, "NORTH", "USD"),
            ("3001", FEB, "NORTH", "USD"),
            ("3002", FEB, "NORTH", "USD"),
        ]
        + [
            ("3002", JAN, "OTHER", "GBP"),
            ("3003", JAN, "OTHER", None),
            ("3003", FEB, "OTHER", None),
        ]
    )


def test_deduplicates_identical_rows_and_drops_conflicting_keys(spark):
    rows = [
        ("same", "USD"),
        ("same", "USD"),
        ("null", None),
        ("null", None),
        ("torn", "USD"),
        ("torn", None),
    ]
    df = make_df(spark, "unit currency", rows)
    assert row_multiset(deduplicate_dropping_conflicts(df, ["unit"])) == Counter(
        [("same", "USD"), ("null", None)]
    )
    assert row_multiset(
        find_duplicate_keys(df, ["unit"]).filter("rejected"), "unit n_rows n_versions"
    ) == Counter([("torn", 2, 2)])


def test_latest_account_map_of_year_is_not_backfilled_from_earlier_versions(spark):
    entries = [
        (JAN, "1", "A1"),
        (JAN, "2", "A2"),
        (MAR, "1", "A9"),
        (MAR, "01", "A3"),
        (MAR, "01", "A4"),
    ]
    assert row_multiset(
        current_account_map(make_input_df(spark, "account_map", entries))
    ) == Counter([(2024, "1", "A9")])


def test_first_year_opening_rate_is_prior_december_closing_rate(spark):
    rate_rows = [
        ("Actual", date(2023, 12, 31), "USD", 2, 9),
        (None, FEB, "USD", 3, 4),
        ("Budget", FEB, "USD", 7, 7),
        ("Actual", date(2025, 1, 1), "USD", 5, 6),
    ]
    assert row_multiset(
        prepare_rates(make_input_df(spark, "fx_rates", rate_rows))
    ) == Counter([("USD", FEB, 3, 4, 2), ("USD", date(2025, 1, 1), 5, 6, None)])


def test_attaching_join_key_column_does_not_duplicate_fact_rows(spark):
    lookup = Lookup.of(make_df(spark, "unit currency", [("1", "USD"), ("2", "GBP")]))
    joined = lookup.attach(
        make_df(spark, "unit currency", [("1", "old"), ("3", "old")]),
        ["unit"],
        "unit",
        "currency",
    )
    assert row_multiset(joined) == Counter([("1", "USD"), (None, None)])


def test_lookup_over_broadcast_limit_returns_same_rows_and_splits_hot_key(
    spark, configure
):
    lookup_df = make_df(spark, "unit currency", [("hot", "USD"), ("1", "GBP")])
    facts = spark.range(3000).selectExpr(
        "id AS line_id", "if(id < 2000, 'hot', nullif(string(id % 3), '0')) AS unit"
    )
    broadcast_lookup = Lookup.of(lookup_df)
    configure(
        {
            BROADCAST_LIMIT_SETTING: "10",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    shuffle_lookup = Lookup.of(lookup_df)
    assert broadcast_lookup.fits_broadcast and not shuffle_lookup.fits_broadcast

    joined = shuffle_lookup.attach(facts, ["unit"], "currency")
    assert row_multiset(joined) == row_multiset(
        broadcast_lookup.attach(facts, ["unit"], "currency")
    )
    hot_rows_per_partition = (
        joined.filter("unit = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert hot_rows_per_partition.agg(F.max("count")).first()[0] <= 1000


def test_hot_key_is_salted_in_proportion_to_its_row_count(spark, configure):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure({BROADCAST_LIMIT_SETTING: "0"} | shuffle_conf)
    facts = spark.range(3000).selectExpr(
        "id AS line_id", "if(id < 2000, 'hot', nullif(string(id % 20), '0')) AS unit"
    )
    lookup = Lookup.of(make_df(spark, "unit currency", [("hot", "USD"), ("1", "GBP")]))
    joined = lookup.salted_for("unit", facts.select("unit")).attach(
        facts, ["unit"], "currency"
    )
    assert row_multiset(joined, "currency") == Counter(
        {("USD",): 2000, ("GBP",): 50, (None,): 950}
    )
    assert (
        len(row_multiset(joined.filter("unit = 'hot'").select(spark_partition_id())))
        > 20
    )


def test_aqe_skew_join_splits_hot_key_with_identical_rows(spark, configure):
    thresholds = dict.fromkeys(
        ("skewJoin.skewedPartitionThresholdInBytes", "advisoryPartitionSizeInBytes"),
        "1k",
    )
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            **{f"spark.sql.adaptive.{name}": size for name, size in thresholds.items()},
        }
    )
    facts = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 1000 > 0, 'hot', string(id)) AS unit"
    )
    joined = Lookup.of(make_df(spark, "unit currency", [("hot", "USD")])).attach(
        facts, ["unit"], "currency"
    )
    counts = joined.groupBy("unit", "currency").count()
    assert ("hot", "USD", 299_700) in counts.collect()
    assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
