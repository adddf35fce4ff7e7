import pytest

from wiredesk.llm import joins
from wiredesk.session import session_settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that small tables get the same query plans as large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")
