"""Fixtures that exercise the large-table code paths on small tables."""

import pytest

from clickweir import settings
from clickweir.llm import joins


@pytest.fixture
def no_broadcasts(spark, hot, monkeypatch):
    """Disable broadcast joins for all lookup tables and force salting of hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with settings.applied(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def tiny_batches(spark):
    with settings.applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
