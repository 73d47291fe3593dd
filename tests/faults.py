"""Fault injection helpers that fail a job at a chosen point. Each `with` block must raise the injected error."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql.streaming import DataStreamWriter

from adledger.sources.schemas import TableSpec
from adledger.sources.table import Table

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def fail_on_call(owner: object, name: str, call: int = 1) -> AbstractContextManager:
    """Fail invocation number `call` (1-based) of a function instead of executing it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    return _inject_failure(owner, name, call_or_fail)


def fail_during_overwrite(spec: TableSpec) -> AbstractContextManager:
    """Fail mid-overwrite, after a table's old partitions are deleted but before the new ones are written."""
    original_replace = Table.replace

    def replace_or_fail(table, rows, scope=None):
        if table.spec != spec or scope is None:
            return original_replace(table, rows, scope)
        original_replace(table, rows.filter("false"), scope)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return _inject_failure(Table, "replace", replace_or_fail)


def fail_before_batch_commit() -> AbstractContextManager:
    """Fail after a micro-batch is processed but before Spark commits it, so that it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, on_batch):
        def process_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return original_foreach_batch(writer, process_then_fail)

    return _inject_failure(DataStreamWriter, "foreachBatch", register_failing_handler)


@contextmanager
def _inject_failure(owner: object, name: str, replacement: Callable) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, replacement)
        yield
