"""Helpers for comparing a job's output with a reference SQL query run in DuckDB on the same input directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tieout.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows, including duplicates, match the query result, and return the row count.

    Doubles are compared to six significant digits or two decimal places, whichever is looser; other types must match
    exactly.
    """
    conn = connect(data_dir)
    conn.register("actual", actual_df.toArrow())
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema = [row[:2] for row in conn.sql("DESCRIBE actual").fetchall()]
    expected_schema = [row[:2] for row in conn.sql("DESCRIBE expected").fetchall()]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

    double_cols = [name for name, dtype in expected_schema if dtype == "DOUBLE"]
    exact_cols = [name for name, _ in expected_schema if name not in double_cols]
    select_list = ", ".join(exact_cols)
    extra = conn.sql(
        f"SELECT {select_list} FROM actual EXCEPT ALL SELECT {select_list} FROM expected"
    ).fetchall()
    missing = conn.sql(
        f"SELECT {select_list} FROM expected EXCEPT ALL SELECT {select_list} FROM actual"
    ).fetchall()
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"

    join_condition = " AND ".join(
        f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_cols
    )
    for name in double_cols:
        tolerance = f"greatest(0.005, abs(e.{name}) / 1e6)"
        is_close = f"a.{name} IS NOT DISTINCT FROM e.{name} OR abs(a.{name} - e.{name}) <= {tolerance}"
        assert not conn.sql(
            f"FROM actual AS a JOIN expected AS e ON {join_condition} WHERE ({is_close}) IS NOT TRUE"
        ).fetchall()
    return conn.sql("SELECT count(*) FROM expected").fetchall()[0][0]
