"""Run parametrised test cases concurrently, since a small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` with the parameters of each selected test using the calling fixture. Use with ``yield from``."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.node in item.listchain() and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        tuple(case[name] for name in sorted(case)): pool.submit(check, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
