"""Idempotent sinks that apply each micro-batch exactly once, even if Spark retries it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkweave.sources.folders import Location
from linkweave.sources.keyed_table import KeyedTable
from linkweave.sources.scratch import ScratchSpace, scratch_scope


def upsert_into(
    table: KeyedTable,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Upsert each batch of ``updates`` into ``table``, using the batch id as the table version.

    This couples the table to the query's checkpoint directory: reset both or neither.
    ``transform`` derives the rows to upsert from the batch. Its input is materialized in the
    table's session, so it can be read repeatedly and with adaptive query execution, which is
    disabled for stateful streams.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version:
            _drain_batch(batch_df)
        elif transform is None:
            table.patch(batch_df, batch_id)
        else:
            with scratch_scope(table.spark):
                table.patch(
                    transform(ScratchSpace(table.spark).save(batch_df)), batch_id
                )

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _drain_batch(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since its state is only committed when its rows are read."""
    batch_df.write.format("noop").mode("overwrite").save()


class BatchLog:
    """An append-only Parquet dataset with one directory per micro-batch."""

    def __init__(self, root: Location):
        self.root = root

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = self.root / f"batch={batch_id}"
        if batch_dir.is_complete():
            _drain_batch(batch_df)
        else:
            batch_dir.write_parquet(batch_df)

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.root.spark.read.option("recursiveFileLookup", True)
        return reader.load(self.root.uri, format="parquet", schema=schema)

    def read_before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read the batches before ``batch_id``, excluding output from its own failed attempts."""
        previous_batches = {f"batch={i}" for i in range(batch_id)}.intersection(
            self.root.names()
        )
        paths = [(self.root / name).uri for name in sorted(previous_batches)]
        return self.root.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
