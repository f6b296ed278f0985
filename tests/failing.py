"""Fault injection for table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from strongroom.sources.tables import TableStore


@contextmanager
def stopping_at(table_name: str, *, after_write: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after a write to ``table_name``, and assert that the block raises it."""

    def inject_failure(write_fn):
        def wrapper(store, name, *args, **kwargs):
            if name != table_name:
                return write_fn(store, name, *args, **kwargs)
            if after_write:
                write_fn(store, name, *args, **kwargs)
            raise RuntimeError("stopped by the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(TableStore, "append", inject_failure(TableStore.append))
        patch.setattr(TableStore, "replace", inject_failure(TableStore.replace))
        yield
