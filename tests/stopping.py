"""Fault injection for interrupting a job before it commits a write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from termcast.sources import files


@contextmanager
def stopped_before_finishing(table: str, after_writes: int = 0) -> Iterator[None]:
    """Inject a failure after data is written to `table` but before it is committed, and expect the job to raise.

    The first `after_writes` commits to the table are allowed to succeed.
    """
    original_write_text = files.write_text
    allowed_commits = iter(range(after_writes))

    def write_text_or_fail(spark, path: str, text: str) -> None:
        if f"/{table}/_done/" in path and next(allowed_commits, None) is None:
            raise InterruptedError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_text", write_text_or_fail)
        yield
