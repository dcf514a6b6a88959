"""Tests that operators with a shuffle return the same rows when shuffle files are lost mid-run."""

import pytest

from tests.outages import losing_shuffle_files
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.mixing import mix_sources


def packed_mix(spark, data_dir):
    return queries.build_piece_manifest(
        mix_sources(read_table(spark, data_dir, "documents"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.repeated_lines,
        queries.exact_duplicates,
        queries.near_duplicates,
        packed_mix,
    ],
)
def test_query_result_is_unchanged_by_shuffle_file_loss(
    spark, configure, sample_dir, query
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    baseline_rows = sorted(query(spark, sample_dir).collect())
    with losing_shuffle_files(spark, jobs_between=2) as affected_job_ids:
        assert sorted(query(spark, sample_dir).collect()) == baseline_rows
    assert affected_job_ids and baseline_rows
