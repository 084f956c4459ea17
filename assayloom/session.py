"""Spark session defaults and concurrency helpers. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 8
DEFAULT_SETTINGS = {
    "spark.app.name": "assayloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no jars of their own, and a class loader per session slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    overrides = dict(settings or {}) | ({"spark.master": master} if master else {})
    # spark-submit options can only be read once Python is connected to the JVM.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((DEFAULT_SETTINGS | overrides).items()))
    )
    submit_conf = SparkConf()
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if not submit_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults | overrides).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, which is used to size salts and chunks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def step_starter(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits a step to a thread pool and returns its future.

    A step may wait on earlier steps. Exiting the context waits for all steps to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield lambda step: pool.submit(inheritable_thread_target(spark)(step))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle.

    Returns the results in input order. An error is raised only after all steps have finished.
    """
    with step_starter(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
