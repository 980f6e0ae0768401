import pytest

from morrowatt.llm import joins


@pytest.fixture
def large_tables(monkeypatch):
    """Force the join strategy used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
