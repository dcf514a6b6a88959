"""Fault-tolerance tests: job results must not change when shuffle files are lost mid-run."""

import pytest

from tests.compare import assert_matches_sql
from tests.outages import losing_shuffle_files
from tieout.catalog import JOBS
from tieout.statements import build_statement


@pytest.mark.parametrize(
    "name", ["lite_ledger", "reversal_chains", "intercompany_document_matching"]
)
def test_job_recovers_from_shuffle_file_loss(spark, configure, awkward_dir, name):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    with losing_shuffle_files(spark, jobs_between=2) as injected_failures:
        assert (
            assert_matches_sql(
                JOBS[name](spark, awkward_dir), build_statement(name), awkward_dir
            )
            > 0
        )
    assert injected_failures
