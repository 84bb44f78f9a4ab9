"""Run tests concurrently. Spark's query planning is single-threaded and dominates the runtime on small inputs."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


class ConcurrentTestRunner:
    """Submits all tests marked `overlap` to a thread pool when the first one is reached.

    These tests may use their own parameters, `tmp_path` and session-scoped fixtures.
    """

    def __init__(self, request: pytest.FixtureRequest):
        self._request = request
        self._pool = ThreadPoolExecutor(max_workers=min(os.cpu_count() or 1, 7))
        self._runs: dict[pytest.Item, Future] = {}

    def wait_for(self, test: pytest.Function) -> None:
        """Block until `test` finishes, re-raising its exception if it failed."""
        if not self._runs:
            marked_tests = [
                item
                for item in test.session.items
                if item.get_closest_marker("overlap")
            ]
            self._runs = {
                item: self._pool.submit(item.function, **self._arguments(item))
                for item in marked_tests
            }
        self._runs[test].result()

    def close(self) -> None:
        """Shut down the thread pool, canceling tests that have not started."""
        self._pool.shutdown(cancel_futures=True)

    def _arguments(self, test: pytest.Function) -> dict[str, object]:
        get_fixture = self._request.getfixturevalue
        params = dict(test.callspec.params) if hasattr(test, "callspec") else {}
        params["tmp_path"] = get_fixture("tmp_path_factory").mktemp("test")
        arg_names = inspect.signature(test.function).parameters
        return {
            name: params[name] if name in params else get_fixture(name)
            for name in arg_names
        }
