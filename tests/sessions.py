"""Spark configuration and concurrency helpers for tests."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

# Disable auto-broadcast joins and partition coalescing so small inputs use large-table plans.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[tuple, Future]:
    """Call `check` with the parameters of each selected test that uses the requesting fixture.

    Jobs on small tables leave most cores idle, so the checks run concurrently. The returned
    futures are keyed by parameter tuple so that each test can look up its own result.
    """
    param_names = inspect.signature(check).parameters
    cases = [
        tuple(test.callspec.params[name] for name in param_names)
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(check, *case) for case in cases}
