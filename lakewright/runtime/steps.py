"""Run job steps concurrently or with retries."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

log = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that a small one doesn't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


def run_with_retries(
    name: str, step: Callable[[], Result], retries: int, delay_seconds: float
) -> Result:
    """Run an idempotent step, retrying up to ``retries`` times on failure."""
    for _ in range(retries):
        try:
            return step()
        except Exception as error:
            log.warning(
                "step %s failed (%s); trying again in %s s", name, error, delay_seconds
            )
            time.sleep(delay_seconds)
    return step()
