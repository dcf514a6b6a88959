"""Fixtures for the corpus tests."""

import pytest

from tieout.operators.lookup import BROADCAST_LIMIT_SETTING


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so that every join uses the shuffle path."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
