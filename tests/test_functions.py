"""Unit tests for column expressions. The malformed strings are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import FEB, JAN, MAR, make_df
from tieout.functions import amounts, codes, dates, paths
from tieout.rules import Rules
from tieout.schemas import RATE


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper that asserts a column function's output for each input, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, expected: dict, column: str = "text") -> None:
        results = (
            make_df(spark, column, [(value,) for value in expected])
            .select(function(col(column)))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_outputs


def expect_nulls(*values):
    return dict.fromkeys((*values, "", None))


def test_parse_journal_amounts(check):
    valid = {
        "-1,718.55": Decimal("-1718.55"),
        " 12 ": 12,
        "999,999,999,999.9999": Decimal("999999999999.9999"),
    }
    malformed = expect_nulls(
        "1234567890123",
        "1.23456",
        "5-",
        "+5",
        ".5",
        "5.",
        "1e3",
        "1 000",
        "5\n",
        "\t5",
        "٥",
    )
    check(amounts.parse_grouped_number, valid | malformed)


def test_parse_export_amount_treats_single_dash_as_zero(check):
    valid = {
        "-": 0,
        " - ": 0,
        "-500": -5,
        "0.01": Decimal("0.0001"),
        "9" * 14: Decimal("999999999999.99"),
    }
    check(
        amounts.parse_export_amount,
        valid | expect_nulls("--", "9" * 15, "1.234", "1,000", "#N/A"),
    )


def test_parse_exact_decimal_never_rounds(check):
    valid = {"66.666667": Decimal("66.666667"), "0000000100.50000000": Decimal("100.5")}
    check(
        lambda text: amounts.parse_exact_decimal(text, RATE),
        valid | expect_nulls("66.6666667", "1000000", "1e2"),
    )


def test_parse_journal_date_rejects_month_first_format(check):
    day = date(2024, 3, 4)
    valid = {
        "2024-03-04": day,
        "2024/3/4": day,
        "2024/03/04": day,
        "4/3/2024": day,
        "29/2/2024": date(2024, 2, 29),
    }
    malformed = expect_nulls(
        "2024-3-4",
        "3/13/2024",
        "29/2/2023",
        "04.03.2024",
        " 2024-03-04",
        "0000-01-01",
        "4/3/24",
    )
    check(dates.parse_journal_date, valid | malformed)


def test_period_closes_at_midnight_utc(check):
    expected_periods = {
        datetime(2024, 2, 9, 23, 59, 59, 999_999, UTC): JAN,
        datetime(2024, 2, 10, tzinfo=UTC): FEB,
    }
    check(
        lambda timestamp: dates.open_period(timestamp, 10),
        expected_periods,
        column="received_at",
    )


def test_parse_export_paths(check):
    invalid = expect_nulls(
        "2024/13/GRP.csv",
        "2024/3/GRP.csv",
        "2024/03/x/GRP.csv",
        "2024/03/GRP.txt",
        "abcd/ef/g.csv",
    )
    check(
        paths.export_period,
        {"2024/03/GRP a.csv": MAR, "2024/03/LC/GRP.csv": MAR} | invalid,
    )
    check(
        paths.export_scope,
        {
            "2024/03/GRP-WEST a b.csv": "GRP-WEST",
            "2024/03/LC/G.1.csv": "G.1",
            "x/A\tb.csv": "A",
        },
    )
    check(paths.export_basis, {"2024/03/LC/GRP.csv": "LC", "2024/03/LC GRP.csv": "EUR"})


def test_parse_package_and_scope_paths(check):
    check(
        paths.package_period,
        {"2024/03/Package 03M a.csv": MAR}
        | expect_nulls("2024/04/P 03M.csv", "2024/03/P03M"),
    )
    valid = {"2024/07/Scope 3M 2M.csv": MAR, "2024/Scope 02M.csv": FEB}
    invalid = expect_nulls(
        "2024/Scope 13M.csv", "2024/Scope M.csv", f"2024/Scope {'9' * 30}M.csv"
    )
    check(paths.scope_period, valid | invalid)


def test_code_predicates_return_false_for_null(check):
    check(codes.is_result, {"R7": True, "r7": False, "A1": False, None: False})
    check(
        lambda code: codes.matches_code(code, pattern="R.{4}"),
        {"R7000": True, "R7000000": False, None: False},
    )
    check(
        lambda code: codes.matches_code(code, values=["F28"]),
        {"F28": True, "F2": False, None: False},
    )
    check(
        codes.named_partner,
        {"3002": "3002", "finance1": "finance1"} | expect_nulls("nan", "S9999"),
    )


def test_excluded_gl_accounts(check):
    excluded = dict.fromkeys(
        ("8800000001", "2629900999", "002629900999", "9" * 50), True
    )
    included = dict.fromkeys(
        ("8800000000", "0" * 40 + "1", "9999999999X", " 9999999999", "-", "", None),
        False,
    )
    check(codes.is_excluded_gl, excluded | included)
    custom_rules = Rules(gl_ceiling=10, excluded_gl_accounts=())
    check(
        lambda code: codes.is_excluded_gl(code, custom_rules), {"11": True, "10": False}
    )


def test_currency_conversion_rounds_half_away_from_zero(spark):
    df = make_df(
        spark,
        "amount_lc fx_rate",
        [("0.0001", 200), ("-0.0001", 200), ("0.0001", "0.5"), (1, 0), (1, None)],
    )
    converted_df = df.select(
        amounts.to_eur("amount_lc", "fx_rate"), amounts.to_local("amount_lc", "fx_rate")
    )
    assert [
        tuple(value and str(value) for value in row) for row in converted_df.collect()
    ] == [
        ("0.000001", "0.0200"),
        ("-0.000001", "-0.0200"),
        ("0.000200", "0.0001"),
        (None, 0),
        (None, None),
    ]
