"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all ``actions`` to completion and return their results, or raise the first error in argument order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    return run_with_dependencies(
        spark, {str(index): ((), action) for index, action in enumerate(actions)}
    )


def run_with_dependencies(
    spark: SparkSession, steps: Mapping[str, tuple[Iterable[str], Callable[[], Any]]]
) -> list[Any]:
    """Run named steps like :func:`run_concurrently`, each waiting for its dependencies listed earlier in ``steps``."""

    def run_step(upstream_futures: list[Future], action: Callable[[], Any]) -> Any:
        for upstream in upstream_futures:
            upstream.result()
        return action()

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        for name, (dependencies, action) in steps.items():
            upstream_futures = [
                futures[dependency]
                for dependency in dependencies
                if dependency in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_step), upstream_futures, action
            )
    return [future.result() for future in futures.values()]
