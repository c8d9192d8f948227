"""Fault injection for simulating a cluster failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch function ``name`` of a module or class to fail after ``after`` calls, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
