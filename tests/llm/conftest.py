"""Fixtures for the corpus tests."""

import pytest

from deskroute.llm import corpus
from tests.support import session_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request, spark, monkeypatch):
    """Run a test with default settings, then simulate a large corpus with no broadcast joins and many hot keys."""
    force_shuffle = request.param == "shuffled"
    if force_shuffle:
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(corpus, "ROWS_PER_SLICE", 2)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if force_shuffle else {}
    ):
        yield
