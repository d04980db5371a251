import pytest


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins so lookups run as they would on a large corpus."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def tiny_batches(configure):
    """Use small Arrow batches so that groups and documents span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
