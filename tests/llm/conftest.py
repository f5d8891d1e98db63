import pytest

from featureloom.llm import decontamination, steps


@pytest.fixture
def without_broadcasts(like_a_cluster, monkeypatch):
    """Force every join onto the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", -1)
