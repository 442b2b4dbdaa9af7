"""Backfill streaming queries by replaying a stored table as batches of files."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkweave.session import clone_session, unset
from linkweave.sources.folders import Location
from linkweave.sources.inputs import IncrementalInput

N_REPLAY_BATCHES = 3
MAX_BYTES_PER_BATCH = 256 * 2**30

_FILE_MANIFEST = "_files.json"

# State is unbounded without watermarks, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    source_dir: Location, schema: StructType | str, n_partitions: int
) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir`` in size-limited micro-batches.

    Queries on the stream use ``n_partitions`` state partitions, which can't change once they start.
    """
    source_dir.make_folder()
    settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    session = clone_session(
        source_dir.spark, settings | unset(source_dir.spark, _STATE_STORE_DEFAULTS)
    )
    reader = session.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(source_dir.uri, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, checkpoint: Location) -> None:
    """Start a query from ``checkpoint``, process all available data, then stop it."""
    query = (
        writer.option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class Replay:
    """Replay an incremental input as file batches, published one at a time under ``root``.

    Each run stages one increment (the rows no earlier run has seen) along with a manifest of the
    input files. If a run is interrupted, the next run publishes the remaining staged batches
    first, so every row is delivered exactly once.
    """

    def __init__(
        self,
        source: IncrementalInput,
        root: Location,
        n_batches: int = N_REPLAY_BATCHES,
    ):
        self._waiting = root / "waiting"
        self._landed = root / "landed"
        self._n_deliveries = n_batches
        self._source = source
        self._table = source.read(None)
        n_cores = root.spark.sparkContext.defaultParallelism
        self.n_partitions = max(n_cores, self._table.rdd.getNumPartitions())
        self.stream = read_file_stream(
            self._landed, self._table.schema, self.n_partitions
        )

    def deliveries(self) -> Iterator[str]:
        """Publish the batches in order, yielding after each so the caller can process it."""
        yield from self._landed.names()[-1:]
        increments = [
            name
            for name in self._waiting.names()
            if (self._waiting / name / _FILE_MANIFEST).exists()
        ]
        previous_versions = {}
        if increments:
            yield from self._land(increments[-1])
            previous_versions = json.loads(
                (self._waiting / increments[-1] / _FILE_MANIFEST).read_text()
            )
        if previous_versions != self._source.versions:
            increment = f"{len(increments):06d}"
            batch_index = pmod(monotonically_increasing_id(), self._n_deliveries)
            increment_df = self._rows_since(previous_versions).withColumn(
                "delivery", batch_index
            )
            (self._waiting / increment).write_parquet(increment_df, "delivery")
            temp_manifest = self._waiting / increment / f"{_FILE_MANIFEST}.draft"
            temp_manifest.write_text(json.dumps(self._source.versions))
            temp_manifest.move_to(self._waiting / increment / _FILE_MANIFEST)
            yield from self._land(increment)
        if not self._landed.names():
            # Publish one batch even for an empty table, so the queries create their outputs.
            (self._landed / "0").write_parquet(self._table.limit(0))
            yield "0"

    def _rows_since(self, previous_versions: dict[str, str]) -> DataFrame:
        """Read only new files, or diff against published rows if a known file has changed."""
        current_versions = self._source.versions
        if previous_versions.items() <= current_versions.items():
            return self._source.read(
                sorted(current_versions.keys() - previous_versions.keys())
            )
        reader = self._landed.spark.read.schema(self._table.schema)
        published_df = reader.parquet(self._landed.uri, recursiveFileLookup=True)
        return self._source.read(sorted(current_versions)).exceptAll(published_df)

    def _land(self, increment: str) -> Iterator[str]:
        for name in (self._waiting / increment).names():
            if name.startswith("delivery="):
                (self._waiting / increment / name).move_to(
                    self._landed / f"{increment}-{name}"
                )
                yield name
