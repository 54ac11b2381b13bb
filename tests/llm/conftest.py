"""Fixtures for the corpus operator tests."""

import pytest

from faretrail.runtime import session_settings


@pytest.fixture
def scattered(spark):
    """Yield a session that simulates large inputs: multiple partitions, small Arrow batches, no auto-broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield spark
