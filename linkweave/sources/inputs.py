"""Readers for the Parquet input datasets under a root folder."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkweave.session import run_concurrently
from linkweave.sources.folders import Location
from linkweave.sources.schemas import INPUTS

log = logging.getLogger(__name__)


class MissingDatasetError(FileNotFoundError):
    """Raised when a required dataset is not found."""


class MissingColumnError(ValueError):
    """Raised when a dataset is missing a column from its declared schema."""


def locate_dataset(root: Location, name: str, candidates: Sequence[str]) -> Location:
    """Return the first candidate path for dataset ``name`` that exists under ``root``."""
    for candidate in candidates:
        if (root / candidate).exists():
            return root / candidate
    raise MissingDatasetError(f"dataset {name} is missing under {root.uri}")


def _locate_input(spark: SparkSession, input_root: str, name: str) -> Location:
    short_name = name.removeprefix("wiki_")
    candidates = (f"{name}.parquet", name, f"{short_name}.parquet", short_name)
    return locate_dataset(Location(spark, str(input_root)), name, candidates)


def read_input(
    spark: SparkSession, input_root: str, name: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a dataset, or only the given ``files``, and conform it to its declared schema.

    The dataset may be a file or a folder, with or without the ``.parquet`` suffix. The ``wiki_``
    prefix of dump tables is optional.
    """
    dataset = _locate_input(spark, input_root, name)
    if files and dataset.is_folder():
        df = spark.read.option("basePath", dataset.uri).parquet(*files)
    else:
        df = spark.read.parquet(dataset.uri)
    missing = [column for column in INPUTS[name].names if column not in df.columns]
    if missing:
        raise MissingColumnError(f"dataset {name} lacks {', '.join(missing)}")
    return df.to(INPUTS[name])


class IncrementalInput(NamedTuple):
    """An input that can gain files: their versions and a reader for a subset (all if None)."""

    versions: dict[str, str]
    read: Callable[[Sequence[str] | None], DataFrame]


def growing_input(spark: SparkSession, input_root: str, name: str) -> IncrementalInput:
    versions = _locate_input(spark, input_root, name).file_versions()
    return IncrementalInput(versions, partial(read_input, spark, input_root, name))


def fingerprint_dump(spark: SparkSession, input_root: str, *tables: str) -> str:
    """Return a short hash of the tables' file metadata, to detect changes without reading rows."""
    datasets = [f"wiki_{table}" for table in tables]
    inputs = run_concurrently(
        spark, partial(growing_input, spark, input_root), datasets
    )
    listing = json.dumps([source.versions for source in inputs], sort_keys=True)
    return hashlib.sha256(listing.encode()).hexdigest()[:16]


def read_tables(spark: SparkSession, input_root: str, *tables: str) -> list[DataFrame]:
    """Read the given dump tables, such as ``page`` and ``redirect``."""
    datasets = (f"wiki_{table}" for table in tables)
    return run_concurrently(spark, partial(read_input, spark, input_root), datasets)


class Dump(NamedTuple):
    """The four tables of a wiki dump."""

    page: DataFrame
    pagelinks: DataFrame
    redirect: DataFrame
    linktarget: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_root: str) -> "Dump":
        return cls(*read_tables(spark, input_root, *cls._fields))

    def as_views(self, cache: bool = False) -> "Dump":
        """Register temp views such as ``page`` and ``wiki_page`` and return a dump backed by them.

        Caching is useful for interactive SQL. Jobs leave it off because it defeats column pruning.
        """
        for name, table in self._asdict().items():
            if cache:
                table.cache()
            table.createOrReplaceTempView(name)
            table.createOrReplaceTempView(f"wiki_{name}")
        return Dump(*map(self.page.sparkSession.table, self._fields))

    def report_empty(self) -> list[str]:
        """Log a warning for each empty table and return their names."""
        is_empty = run_concurrently(
            self.page.sparkSession, lambda table: table.isEmpty(), self
        )
        empty_tables = list(compress(self._fields, is_empty))
        for name in empty_tables:
            log.warning("input %s is empty", name)
        return empty_tables
