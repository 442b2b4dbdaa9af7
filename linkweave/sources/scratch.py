"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing a result as Parquet and reading it back cuts its lineage, survives the loss of any
executor, and tells the planner its true size. It also leaves a plain scan in front of the next
join, which is the shape that adaptive execution needs in order to split a hot key.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, Self
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linkweave.sources.folders import TempFolder

_SCOPE = ContextVar("scratch_scope", default=f"linkweave-{uuid.uuid4().hex}")
_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()

# Dictionary encoding saves little on IDs, and with skewed keys it makes a large table look small
# enough to broadcast. Scratch tables are only read after the write returns, so skip _SUCCESS.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="linkweave-", ignore_cleanup_errors=True)


def _get_scope_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(
        spark, f"{_ensure_checkpoint_folder(spark).rstrip('/')}/{_SCOPE.get()}"
    )


def new_temp_folder(spark: SparkSession, label: str) -> TempFolder:
    """Return a unique temporary folder path on shared storage."""
    return _get_scope_folder(spark) / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit; consume or save results before then.

    Tables created outside any scope are kept, because lazy results may still depend on them.
    """
    token = _SCOPE.set(f"linkweave-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        folder = _get_scope_folder(spark)
        _SCOPE.reset(token)
        folder.remove()


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``n_rows`` and ``metrics`` during the next action."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, count("*").alias("n_rows"), *aggregates),
        observation,
    )


class ScratchSpace:
    """Tracks one algorithm's intermediate tables; as a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_only()

    def save(self, rows: DataFrame) -> DataFrame:
        folder = new_temp_folder(self._spark, "table")
        rows.write.options(**_WRITE_OPTIONS).parquet(folder.uri)
        saved = self._spark.read.schema(rows.schema).parquet(folder.uri)
        self._folders[saved] = folder
        return saved

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save ``rows`` and compute ``n_rows`` and ``metrics`` in the same pass."""
        rows, observation = observed(rows, **metrics)
        saved = self.save(rows)
        metric_values = observation.get
        _ROW_COUNTS[saved] = metric_values["n_rows"]
        return saved, metric_values

    def checkpoint(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save_measured``, but use a reliable checkpoint, which preserves partitioning.

        Upstream shuffle files are cleaned up immediately; Spark would wait for garbage collection.
        """
        _ensure_checkpoint_folder(self._spark)
        rows, observation = observed(rows, **metrics)
        saved = rows.checkpoint()
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        checkpoint_path = (
            saved._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self._folders[saved] = TempFolder(self._spark, checkpoint_path)
        return saved, observation.get

    def keep_only(self, *tables: DataFrame | None) -> None:
        """Delete every table in this scratch space except ``tables``."""
        for table in self._folders.keys() - set(tables):
            self._folders.pop(table).remove()


def count_rows(table: DataFrame) -> int:
    """Return the row count of a materialized table, caching it for later calls."""
    if table not in _ROW_COUNTS:
        _ROW_COUNTS[table] = table.count()
    return _ROW_COUNTS[table]


def with_cached_count(view: DataFrame, n_rows: int) -> DataFrame:
    """Cache ``n_rows`` for a view of a materialized table so ``count_rows`` can skip the scan."""
    _ROW_COUNTS[view] = n_rows
    return view


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result until the enclosing ``scratch_scope`` exits."""
    return ScratchSpace(rows.sparkSession).save(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return ``n_rows`` and ``metrics`` from the same pass."""
    return ScratchSpace(rows.sparkSession).save_measured(rows, **metrics)
