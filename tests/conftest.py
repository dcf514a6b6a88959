"""Shared fixtures for the SparkSession and input directories."""

from __future__ import annotations

import os
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward import generate_edge_case_tables
from tests.builders import FEB, JAN, scope_line, write_inputs
from tieout.runtime import build_session

# Each Hypothesis example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset of about fifty units."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def small_group(tmp_path):
    """Return a factory that writes inputs for unit 3001 (USD, January and February) with G/L accounts 1 and 2."""
    lookups = {
        "scope_lines": [scope_line("3001", JAN), scope_line("3001", FEB)],
        "scope_aliases": [("GRP-NORTH", "NORTH")],
        "account_map": [(JAN, "1", "A1"), (JAN, "2", "R1")],
        "fx_rates": [
            ("Actual", date(2023, 12, 1), "USD", 1, 1),
            ("Actual", JAN, "USD", 2, 4),
            ("Actual", FEB, "USD", 5, 10),
        ],
    }
    dir_ids = count()
    return lambda **tables: write_inputs(
        tmp_path / f"inputs{next(dir_ids)}", **lookups | tables
    )
