"""Fault injection to simulate a process crash at a chosen step of a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    owner: Any, step: str, *, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or `after`) call number `call_no` of `owner.step`, and assert that the block raises it."""
    original = getattr(owner, step)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) < call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, step, inject_failure)
        yield
