"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from deskmeter.sources.commits import Commit, CommitLog

_FAILURE_MESSAGE = "stopped by the test"


class CommitFailureInjector:
    """Injects failures into selected commits. Concurrent jobs on different stores can be failed independently."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._steps_left: dict[str, int] = {}
        original_add = CommitLog.add

        def add_or_fail(log: CommitLog, commit: Commit) -> None:
            self._step(log.location)
            original_add(log, commit)
            self._step(log.location)

        monkeypatch.setattr(CommitLog, "add", add_or_fail)

    @contextmanager
    def at_commit(
        self, store_path: str, commit_number: int, completed: bool = False
    ) -> Iterator[None]:
        """Expect the block to fail just before its nth commit under `store_path`, or just after it if `completed`."""
        self._steps_left[store_path] = 2 * commit_number - 1 + completed
        try:
            with pytest.raises(Exception, match=_FAILURE_MESSAGE):
                yield
        finally:
            del self._steps_left[store_path]

    def _step(self, location: str) -> None:
        for store_path in list(self._steps_left):
            if location.startswith(f"{store_path}/"):
                self._steps_left[store_path] -= 1
                if not self._steps_left[store_path]:
                    raise RuntimeError(_FAILURE_MESSAGE)
