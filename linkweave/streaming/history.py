"""Persisted history of a stream's changes, used to look up events related to late arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, floor, sequence, unix_seconds

from linkweave.sources.folders import Location
from linkweave.sources.scratch import materialize, observed

_SECONDS_PER_DAY = 86_400


def periods_since_epoch(period_seconds: int) -> Column:
    """Count whole periods from the epoch to ``changed_at``, regardless of session time zone."""
    return floor(unix_seconds("changed_at") / period_seconds)


class ChangeHistory:
    """Change events partitioned by UTC day, so lookup cost does not grow with history length.

    Rows are deduplicated on read, so it is safe to write the same batch twice.
    """

    def __init__(self, root: Location):
        self._root = root

    def record_and_recall(
        self, batch_df: DataFrame, keys: Sequence[str], window_seconds: int
    ) -> DataFrame:
        """Append a materialized batch and return the distinct changes near it in time for its keys.

        The result covers contiguous ranges of each key's history, extending at least
        ``window_seconds`` before and after each change in ``batch_df``. ``window_seconds`` must
        divide a day evenly.
        """
        if _SECONDS_PER_DAY % window_seconds:
            raise ValueError(f"{window_seconds} seconds don't divide a day")
        by_day = batch_df.withColumn("day", periods_since_epoch(_SECONDS_PER_DAY)).hint(
            "rebalance", "day"
        )
        by_day, observation = observed(by_day, days=collect_set("day"))
        by_day.write.parquet(self._root.uri, mode="append", partitionBy="day")
        partitions = {
            f"day={day + offset}"
            for day in observation.get["days"]
            for offset in (-1, 0, 1)
        }
        paths = [
            (self._root / name).uri for name in self._root.names() if name in partitions
        ]

        period = periods_since_epoch(window_seconds)
        lookup_keys = batch_df.select(
            *keys, explode(sequence(period - 1, period + 1)).alias("period")
        )
        history_df = self._root.spark.read.schema(batch_df.schema).parquet(*paths)
        return (
            history_df.withColumn("period", period)
            .join(materialize(lookup_keys.distinct()), lookup_keys.columns, "left_semi")
            .select(*batch_df.columns)
            .distinct()
        )
