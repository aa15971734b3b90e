"""Inject a job failure after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rollbook.sources.tables import CommitLog


@contextmanager
def stopped_before_commit_of(table: str) -> Iterator[None]:
    original_finish = CommitLog.finish

    def finish_or_fail(commit_log: CommitLog, *args) -> None:
        if commit_log.location.endswith(f"/{table}"):
            raise RuntimeError("stopped by the test")
        original_finish(commit_log, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CommitLog, "finish", finish_or_fail)
        yield
