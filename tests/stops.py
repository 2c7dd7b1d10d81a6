"""Fault injection for interrupting a job after it writes rows but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from types import ModuleType
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_call(
    module: ModuleType,
    function_name: str,
    call_number: int = 1,
    afterwards: bool = False,
) -> Iterator[None]:
    """Raise ``Stopped`` instead of running a function's n-th call, or right after it if ``afterwards`` is set."""
    original = getattr(module, function_name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(module, function_name, inject_failure):
        yield
