"""Run Spark jobs concurrently when each is too small to saturate the cluster."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_jobs(
    spark: SparkSession, at_once: int, must_succeed: bool = True
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits `job(*args)` to a thread pool with `at_once` workers.

    Jobs inherit the caller's job group, scheduler pool and context variables. On exit, wait for all jobs to
    finish and, if `must_succeed` is set, raise the first error in submission order.
    """
    futures = []

    def submit(job: Callable, *args: object) -> Future:
        futures.append(
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), *args
            )
        )
        return futures[-1]

    with ThreadPoolExecutor(at_once) as pool:
        yield submit
    for future in futures if must_succeed else ():
        future.result()
