import pytest

from cohort_courier.operators import lookup


@pytest.fixture(params=["small", "as if large"])
def either_size(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def small_broadcasts(configure, monkeypatch) -> None:
    """Limit broadcasts to 10 KB, so a few thousand rows exceed the limit but their bitset fits."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
