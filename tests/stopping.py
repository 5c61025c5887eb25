"""Fault injection helpers that simulate a crash at a chosen point in a load."""

from contextlib import contextmanager

import pytest

from aeromart.schemas import Table
from aeromart.sources.warehouse import Warehouse


@contextmanager
def stopped_before(table: Table, method: str = "append"):
    """Inject a failure just before the write to `table` and assert that the enclosed block raises it."""
    yield from _inject_write_failure(table, written=False, method=method)


@contextmanager
def stopped_after(table: Table):
    """Inject a failure just after the write to `table` and assert that the enclosed block raises it."""
    yield from _inject_write_failure(table, written=True)


def _inject_write_failure(table: Table, written: bool, method: str = "append"):
    original_write = getattr(Warehouse, method)

    def write_with_failure(warehouse, target, *args, **kwargs):
        result = (
            original_write(warehouse, target, *args, **kwargs)
            if written or target != table
            else None
        )
        if target == table:
            raise RuntimeError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Warehouse, method, write_with_failure)
        yield
