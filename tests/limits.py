"""Threshold overrides for exercising large-table code paths on small test data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from holdfast.operators import joins, ordering, ranking


@contextmanager
def tiny_limits() -> Iterator[None]:
    """Lower the size thresholds so that small inputs use the sliced and salted code paths."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(ordering, "SLICE_ROWS", 40)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 25)
        monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 0)
        yield
