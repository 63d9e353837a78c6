"""Run self-contained tests concurrently, since one small corpus leaves most cores idle."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="package", autouse=True)
def self_contained_tests(request, spark, tmp_path_factory):
    """Run each selected test that needs only Spark and directory fixtures in its own session."""
    fixture_factories = {
        "spark": spark.newSession,
        "sample_dir": lambda: request.getfixturevalue("sample_dir"),
        "tmp_path": lambda: tmp_path_factory.mktemp("test"),
    }
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            fixture_names = (
                inspect.signature(test.function).parameters.keys() - params.keys()
            )
            is_candidate = "spark" in fixture_names and not test.get_closest_marker(
                "hypothesis"
            )
            if (
                test.path.parent == Path(__file__).parent
                and is_candidate
                and fixture_names <= fixture_factories.keys()
            ):
                fixtures = {name: fixture_factories[name]() for name in fixture_names}
                test.stash[_FUTURE_KEY] = pool.submit(
                    test.function, **params, **fixtures
                )


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the outcome of a test already run in the thread pool, re-raising any exception."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
