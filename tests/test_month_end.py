"""End-to-end tests for the month-end close: outputs, failure handling, resumption and reruns."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    package_line,
    write_inputs,
    write_table,
)
from tieout.plans import jobs, stages
from tieout.plans.close import Close
from tieout.rules import Rules
from tieout.sources.sinks import Output


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_strict_mode_raises_on_missing_file_before_writing_figures(spark, tmp_path):
    delivered = [("GRP", JAN), ("NORTH", JAN), ("GRP", FEB)]
    data_dir = write_inputs(
        tmp_path / "in",
        export_lines=[export_line(None, None, *file) for file in delivered],
    )
    with pytest.raises(
        stages.MissingDeliveryError, match=r"No file for EUR:NORTH 2024-02\."
    ):
        jobs.monthly_group_figures(
            spark,
            data_dir,
            f"{tmp_path}/out",
            strict=True,
            rules=Rules(sub_groups=("NORTH",)),
        )
    assert set(os.listdir(tmp_path / "out")) == {"missing_exports", "_results"}


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "lite_ledger" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        Output(spark, str(tmp_path)).publish("lite_ledger", spark.range(1))
    assert unmanaged_file.read_text() == "keep"


def test_packages_run_through_last_month_and_rerun_overwrites_output(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", package_lines=[package_line(10, JAN), package_line(30, MAR)]
    )
    out_dir = f"{tmp_path}/out"
    all_months = jobs.unit_ledger(spark, data_dir, out_dir, mode="packages")
    assert row_multiset(all_months, "period amount_lc") == Counter(
        [(JAN, 10), (FEB, -10), (MAR, 30)]
    )
    assert "mapped_journals" not in os.listdir(out_dir)

    through_february = jobs.monthly_packages(
        spark, data_dir, out_dir, last_month=date(2024, 2, 29)
    )
    assert row_multiset(through_february, "period amount_lc") == Counter(
        [(JAN, 10), (FEB, -10)]
    )
    assert row_multiset(spark.read.parquet(f"{out_dir}/missing_packages")) == Counter(
        [("packages", FEB)]
    )


def test_stage_is_reused_only_when_inputs_rules_and_last_month_match(
    spark, small_group, tmp_path
):
    data_dir = small_group(package_lines=[package_line(10, JAN), package_line(30, FEB)])
    stages_dir = f"{tmp_path}/out"
    jobs.monthly_packages(spark, data_dir, stages_dir, last_month=JAN)

    def is_reused(**options):
        return Close(spark, data_dir, stages_dir=stages_dir, **options).is_published(
            "monthly_packages"
        )

    rebuilt = Close(spark, data_dir, stages_dir=stages_dir).monthly_packages
    assert row_multiset(rebuilt, "period amount_lc") == Counter([(JAN, 10), (FEB, 20)])
    assert not is_reused(last_month=JAN, rules=Rules(package_unit_prefix="4"))
    write_table(Path(data_dir, "fx_rates.parquet"), "fx_rates", [])
    assert is_reused(last_month=JAN)
    write_table(Path(data_dir, "scope_lines.parquet"), "scope_lines", [])
    assert not is_reused(last_month=JAN)
