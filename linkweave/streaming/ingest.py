"""Streaming ingestion of JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkweave.functions.json_lines import LOADED
from linkweave.sources.json_export import parse_lines, rejected
from linkweave.streaming.sinks import BatchLog


def ingest_lines(
    lines: DataFrame, schema: StructType, table: BatchLog, quarantine: BatchLog
) -> DataStreamWriter:
    """Parse ``(line_id, raw_line)``; write valid rows to ``table``, the rest to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_df = batch_df.where(col("status") == LOADED)
            table.append(valid_df.select("line_id", *schema.names), batch_id)
            quarantine.append(rejected(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return parse_lines(
        lines.select("line_id", "raw_line"), schema
    ).writeStream.foreachBatch(write_batch)
