"""Fault injection that fails a job when it publishes a table."""

from contextlib import contextmanager
from itertools import count

import pytest

from marketstrata.storage.tables import PartFolder


@contextmanager
def stopping_at(table_name, publication=1, after=False):
    """Inject a failure just before, or ``after``, the table's n-th publish and assert that the block raises it."""
    original_publish = PartFolder.publish
    publish_counter = count(1)

    def publish_with_failure(table, *args):
        should_fail = table.name == table_name and next(publish_counter) == publication
        if after or not should_fail:
            original_publish(table, *args)
        if should_fail:
            raise ConnectionError("made-up failure")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up failure"
    ):
        monkeypatch.setattr(PartFolder, "publish", publish_with_failure)
        yield
