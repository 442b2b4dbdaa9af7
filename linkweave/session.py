"""SparkSession creation and configuration for link-graph jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs run the same few plans many times; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_JOB_DEFAULTS = {
    # Popular pages skew most joins, so skew handling is worth an occasional extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An edge compresses to a few bytes, so the default minimum partition size would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Compression also makes file size a poor estimate, so leave most broadcast decisions to AQE.
    _BROADCAST_THRESHOLD_KEY: "2m",
    # Let the repeated plans of iterative jobs hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}


def create_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for link-graph jobs; ``config`` extends or overrides the defaults.

    The library returns the same results on any other session and does not modify its configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_CONFIG, **(config or {})}).getOrCreate()
    apply_job_defaults(spark)
    return spark


def unset(spark: SparkSession, defaults: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``defaults`` whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply the job defaults to an existing session without overriding explicit settings."""
    aqe_threshold = {
        _ADAPTIVE_BROADCAST_THRESHOLD_KEY: spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    }
    for key, value in unset(spark, _JOB_DEFAULTS | aqe_threshold).items():
        spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited.get(key) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on a few independent items in a thread pool so their Spark jobs overlap."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's scratch scope and job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
