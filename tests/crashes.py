"""Simulate a job crash by injecting a failure at a given step."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


@contextmanager
def crash_in(owner, step, after_calls=0):
    """Patch ``step`` on ``owner`` to raise after ``after_calls`` calls and expect the block to fail."""
    original = getattr(owner, step)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("planned crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, inject_failure)
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="planned crash"
        ):
            yield
