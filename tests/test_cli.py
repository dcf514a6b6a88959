"""Tests for the command-line interface."""

import pytest

from tests.builders import row_multiset, journal_line, write_table
from tieout.catalog import JOBS
from tieout.cli import main
from tieout.sources.sinks import Output


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    described_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert described_jobs >= JOBS.keys()


def test_run_rejects_unsupported_job_option(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "run",
                "trial_balance",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--top",
                "3",
            ]
        )
    assert "trial_balance has no use for: top" in capsys.readouterr().err


def test_stream_once_processes_available_files_and_stops(spark, awkward_dir, tmp_path):
    write_table(
        tmp_path / "landing" / "first.parquet", "journal_lines", [journal_line(7)]
    )
    path_args = [
        "--input",
        awkward_dir,
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["stream", "mapped_journals", *path_args, "--once"])
    assert set(
        row_multiset(
            Output(spark, f"{tmp_path}/out").read("mapped_journals"), "unit amount_lc"
        )
    ) == {("3001", 7)}
    assert not spark.streams.active
