"""Scratch storage for operators whose shuffles are as large as the corpus."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from linkweave.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space on shared cluster storage whose tables are deleted on exit.

    Within the context, shuffle files are deleted as soon as their output table is written, unless
    the session already configures shuffle cleanup. By default, Spark keeps them until garbage
    collection.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_KEY)
        yield stack.enter_context(ScratchSpace(spark))


def choose_group_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Choose enough groups to limit each to about ``target_size`` and balance load across tasks."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((total_size or 0) / target_size), 2 * n_partitions)
