"""Edge-case input data for a small synthetic corporate group, corrupted in every way the jobs must handle.

Codes are sampled from short lists so that keys collide, and every list includes nulls, near misses and boundary
values. One month of 2024 has no files, and 2025 has only January.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.builders import (
    make_file_row,
    export_line,
    journal_line,
    package_line,
    scope_line,
)

TEST_PERIODS = [date(2024, month, 1) for month in (1, 2, 3, 4, 5, 6, 8, 9)] + [
    date(2025, 1, 1)
]
UNITS = ["3001", "3001", "3001", "3002", "3002", "3003", "3é", "4001", "-", None]
PARTNERS = [None, None, None, None, "3001", "3002", "3003", "S9999"]
ACCOUNT_MAP = {
    "0010000001": "A1000000",
    "4200000001": "A4200000",
    "4300000001": "A4300000",
    "4400000001": "A4400000",
    "2000000001": "P1000",
    "8800000000": "P8800000",
    "8800000001": "R7000000",
    "02629900999": "A1000000",
    "6871000001": "R6871000",
    "7000000001": "R7000",
}
ACCOUNTS = sorted({*ACCOUNT_MAP.values(), "X9000000"})
FLOWS = [
    "F00",
    "F10",
    "F15",
    "F15",
    "F20",
    "F28",
    "F30",
    "F32",
    "F45",
    "F80",
    "F99",
    "F99",
    "F99",
    "FA1",
    None,
]
AMOUNTS = (
    "0 0.005 0.01 -0.015 0.025 0.3 9.99 10 -10 100 -100 1234.5678 -77000.125".split()
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "journal_lines": [
            _random_journal_line(rng) | {"line_id": line_id}
            for line_id in range(1, 901)
        ],
        "export_lines": _with_duplicates(
            rng, [_random_export_line(rng) for _ in range(1200)]
        ),
        "package_lines": _with_duplicates(
            rng,
            [_random_package_line(rng) for _ in range(700)]
            + _linear_trend_package_lines(),
        ),
        "scope_lines": _with_duplicates(rng, _random_scope_lines(rng)),
        "extra_units": [
            ("3002", "Second", "Full", 100, 60, 60),
            ("3002", "Second", "Full", 100, 60, 60),
            ("3003", "Third", "Full", 100, 50, None),
            ("4001", "Fourth", "Equity", 30, 30, 30),
            ("4001", None, "Equity", 30, 30, 30),
            ("5001",),
            (None, "Nameless"),
        ],
        "company_currencies": [
            ("3002", "GBP"),
            ("3002", "GBP"),
            ("3003", "USD"),
            ("3003", None),
            (None, "EUR"),
        ],
        "scope_aliases": [
            ("GRP-NORTH", "NORTH"),
            ("ISLES", "ISLES"),
            ("TOP-GRP", "GRP"),
        ],
        "account_map": _with_duplicates(rng, _account_map_rows()),
        "fx_rates": _with_duplicates(rng, _random_fx_rates(rng)),
        "csv_files": [
            make_file_row(f"journals/2024/{name}", b"")
            for name in ("a.csv", "B.csv", "c.txt")
        ],
        "workbook_files": [
            make_file_row(f"journals/2024/{name}", b"PK")
            for name in ("a.xlsx", "b.xlsx", "b.XLSX")
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10)


def _random_journal_line(rng: Random) -> dict:
    choice = rng.choice
    day = choice([*TEST_PERIODS, date(2024, 10, 1)]).replace(day=rng.randint(1, 28))
    date_strings = [
        f"{day:%Y-%m-%d}",
        f"{day.year}/{day.month}/{day.day}",
        f"{day:%d/%m/%Y}",
    ]
    close_cutoff = datetime(day.year, day.month + 1, 10, tzinfo=UTC)
    paths = [f"{day.year}/JE {letter}.csv" for letter in "aBc"] * 5 + [
        f"{day.year}/OPENING.csv",
        "2024/opening.csv",
    ]
    return journal_line(
        choice(
            [
                *AMOUNTS * 3,
                " 1,200.5 ",
                "999,999,999,999.9999",
                "1234567890123",
                "1.23456",
                "5-",
                "1e3",
                "5\n",
                None,
            ]
        ),
        file_path=choice(paths * 3 + ["old/OPENING.csv"]),
        received_at=close_cutoff
        + timedelta(seconds=choice([-864_000, -864_000, -1, 0, 4_000_000])),
        company_code=choice(UNITS),
        gl_account=choice(
            [*ACCOUNT_MAP] * 3
            + ["0010000002", "9" * 45, "CLEARING", "-", "0", "", None]
        ),
        trading_partner=choice([*PARTNERS, "nan", "", "finance1"]),
        amount_doc=choice(["100", "100", "100.5", "-100", None]),
        local_currency=choice(["USD", "usd", "GBP", None]),
        document_currency=choice(["USD", "USD", None]),
        posting_date=choice(
            date_strings * 15
            + ["2024-02-30", "2024-2-3", "12/13/2024", f"{day}\n", "", None]
        ),
        document_date=choice([*date_strings, "31.01.2024", "0000-01-01", None]),
        entry_date=choice([*date_strings, None]),
        document_number=choice([*map(str, range(90)), "-", "", None, None]),
        reversed_with=choice([*map(str, range(100)), *[None] * 200]),
        user_name=choice(["U1", "U2", "", None]),
        line_text=choice(
            [
                "rent",
                "Rent ",
                "na",
                "nan",
                "",
                None,
                ' a,"b"\\\r\nc\rd\n',
                "\U0001f600",
                "x" * 5000,
            ]
        ),
        erp_account=choice([*map(str, range(60)), None]),
        profit_center=choice(["PC1", "PC2", "30010000", "-", "", None]),
        flow_type=choice(
            [
                None,
                None,
                "",
                "120",
                "F10",
                "F28",
                "F30",
                "F32",
                "F45",
                "F80",
                "f30",
                "F3",
                "F30\n",
            ]
        ),
        vendor_no=choice(["V1", "v1", "", None]),
    )


def _random_export_line(rng: Random) -> dict:
    choice = rng.choice
    codes = [
        choice(UNITS),
        choice(ACCOUNTS),
        choice(FLOWS),
        choice(PARTNERS),
        choice(["0LIA01"] * 5 + ["1ADJ01", None]),
    ]
    key = "/".join(
        code or "" for code in [*codes, choice([None] * 8 + ["-", " L1"]), None]
    )
    line = export_line(
        choice([key] * 40 + [f"{key}/", "3001//F15////", None]),
        choice(
            [
                *["100", "-250.5", "0.5", "1.5", "100000", " 7 "] * 5,
                "-",
                " - ",
                "99999999999999",
                "1.234",
                "",
                None,
            ]
        ),
        choice(["GRP", "GRP", "GRP", "NORTH", "NORTH", "ISLES", "GRP-OLD"]),
        choice([*TEST_PERIODS, date(2024, 12, 1)]),
        choice(["", "", "", "", "LC/"]),
    )
    return line | choice(
        [{}] * 60
        + [
            {"file_path": path}
            for path in ("2024/13/GRP a.csv", "2024/02/GRP.csv", "x.txt")
        ]
    )


def _random_package_line(rng: Random) -> dict:
    choice = rng.choice
    line = package_line(
        choice([*AMOUNTS, None]),
        choice(TEST_PERIODS),
        d_ru=choice(UNITS),
        d_ac=choice([*ACCOUNTS, None]),
        d_fl=choice(FLOWS),
        d_au=choice(["0LIA01"] * 5 + [None]),
        d_t1=choice([*PARTNERS, ""]),
    )
    return line | choice(
        [{}] * 30
        + [{"d_nu": "NU1"}, {"d_t2": ""}, {"file_path": "2024/10/Package 09M.csv"}]
    )


def _linear_trend_package_lines() -> list[dict]:
    return [
        package_line(500 * period.month + period.year, period, d_ac="R7000", d_fl="F99")
        for period in TEST_PERIODS
    ]


def _random_scope_lines(rng: Random) -> list[dict]:
    choice = rng.choice
    lines = [
        scope_line("3001", period, conso_method="Full", conso_pct=100, fin_pct=62.5)
        for period in TEST_PERIODS
    ]
    lines += [
        scope_line(
            unit,
            period,
            conso_method=choice(["Full", "Full", "Full", None]),
            conso_pct=choice([100, 100, 100, 50]),
            scope_code=choice(["ISLES", "ISLES", "ISLES", "GONE", None]),
            currency=choice(["EUR", "EUR", "IRR", "IRR", "XXX", None]),
        )
        for unit in ("3002", "3003", "3é", None)
        for period in rng.choices(TEST_PERIODS, k=8)
    ]
    return [
        *lines,
        scope_line("3001", file_path="2024/Scope 13M.csv"),
        scope_line("3001", file_path="2024/02M.csv"),
    ]


def _account_map_rows() -> list[tuple]:
    issue_dates = [date(2024, 2, 1), date(2024, 6, 15), date(2025, 1, 1)]
    rows = [
        (issue_date, gl_account, account)
        for issue_date in issue_dates
        for gl_account, account in ACCOUNT_MAP.items()
    ]
    return rows + [
        (issue_dates[0], "0010000002", "A1000000"),
        (issue_dates[1], "4200000001", None),
        (issue_dates[1], None, "A1000000"),
        (issue_dates[2], "4300000001", "A4400000"),
    ]


def _random_fx_rates(rng: Random) -> list[tuple]:
    months = [
        date(2023, 12, 31),
        *(date(2024, month, 1) for month in range(1, 13)),
        date(2025, 1, 1),
    ]
    rates = [(None, month, "EUR", 1, 1) for month in months]
    for currency, base_rate in (("USD", 1.25), ("GBP", 0.8), ("IRR", 480_000)):
        for month in months:
            closing, average = (
                round(base_rate * rng.choice([1, 1, 1.024, 0.97531]), 6)
                for _ in range(2)
            )
            overrides = {("USD", 3): (0, None), ("GBP", 2): (None, average)}
            if (currency, month.month) != ("GBP", 5):
                rates.append(
                    (
                        "Actual",
                        month,
                        currency,
                        *overrides.get((currency, month.month), (closing, average)),
                    )
                )
    return rates + [
        ("Budget", months[1], "USD", 9, 9),
        ("Forecast", months[6], "USD", 9, 9),
        ("Actual", None, "USD", 9, 9),
        ("Actual", months[1], None, 9, 9),
    ]
