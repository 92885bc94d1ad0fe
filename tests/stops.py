"""Fault injection for jobs that publish tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillworks.tables import Table
from tillworks.warehouse import Warehouse


@contextmanager
def stopped_at_publishing(table: Table, *, published: bool) -> Iterator[None]:
    """Inject a failure when the block publishes ``table``, and assert that the block raises it.

    The failure occurs just after publishing if ``published`` is true, and just before otherwise.
    """
    original_publish = Warehouse.publish

    def failing_publish(
        warehouse: Warehouse, target: Table, *args: object, **kwargs: object
    ) -> None:
        if published or target is not table:
            original_publish(warehouse, target, *args, **kwargs)
        if target is table:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "publish", failing_publish)
        yield
