"""Joins and window aggregations that stay parallel on heavily skewed data."""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Literal, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from linkweave.sources.scratch import (
    ScratchSpace,
    count_rows,
    materialize,
    materialize_with_metrics,
    with_cached_count,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]
SortOrder = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]

MIN_HOT_ROWS = 1_000_000
MATCHES_PER_BLOCK = 256

_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 100
_KNOWN_HOT_KEYS: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


class Lookup(NamedTuple):
    """A lookup table and its join ``keys``, the first of which may be skewed."""

    table: DataFrame
    keys: list[str]
    how: JoinType = "inner"


def salted_join(
    df: DataFrame,
    *lookups: Lookup,
    after: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Join materialized ``df`` to each lookup in turn, salting hot keys across all partitions.

    Adaptive query execution detects skew by compressed size, so it misses a key whose rows are
    duplicates. Here hot keys are detected by row count, and their lookup rows are replicated to
    every salt. ``after`` is called with the result and first key of each join, and may prune the
    result before the next join.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_keys(df, [lookup.keys[0] for lookup in lookups], n_salts)
    is_hot = {
        key: col(key).isin(values) | isnull(key) for key, values in hot_keys.items()
    }
    if is_hot:
        # Assign salts at the scan, where a retried task reads its rows in the same order.
        salt = pmod(xxhash64(monotonically_increasing_id()), n_salts).cast("int")
        df = df.withColumn("_lot", when(reduce(operator.or_, is_hot.values()), salt))
    for table, keys, how in lookups:
        if keys[0] in is_hot:
            needs_salt = is_hot[keys[0]]
            keys = [*keys, "_salt"]
            all_salts = sequence(lit(0), when(needs_salt, n_salts - 1).otherwise(0))
            table = table.dropna(subset=keys[0]).withColumn("_salt", explode(all_salts))
            df = df.withColumn("_salt", when(needs_salt, col("_lot")).otherwise(0))
        df = df.join(table, keys, how)
        if after:
            df = after(df, keys[0])
    return df.drop("_lot", "_salt")


def _find_hot_keys(
    df: DataFrame, columns: list[str], n_partitions: int
) -> dict[str, list]:
    """Sample ``df`` to find, per column, the values with too many rows for a single task.

    A hot key covers at least 0.1% of the rows, so there are few of them. The sample only affects
    partitioning, never the result, and is taken once per DataFrame and column.
    """
    n_rows = count_rows(df)
    hot_threshold = max(MIN_HOT_ROWS, n_rows / min(n_partitions, _MAX_HOT_KEYS))
    if n_rows <= hot_threshold:
        return {}
    cache = _KNOWN_HOT_KEYS.setdefault(df, {})
    if uncached := sorted(set(columns) - cache.keys()):
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
        sample = df.select(*uncached).sample(fraction, seed=0)
        by_value = sample.groupingSets([[column] for column in uncached], *uncached)
        column_name = coalesce(
            *(when(grouping(column) == 0, column) for column in uncached)
        )
        counts = by_value.agg(column_name.alias("_column"), count("*").alias("_count"))
        hot_keys = counts.where(col("_count") >= hot_threshold * fraction).collect()
        for column in uncached:
            cache[column] = [
                row[column] for row in hot_keys if row["_column"] == column
            ]
    return {column: cache[column] for column in columns if cache[column]}


def add_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each ``group`` in a unique ``order``, including the current row.

    Each aggregate pairs a function that can merge its own partial results, such as ``F.sum``,
    ``F.min`` or ``F.bit_xor``, with the value to aggregate. A standard window sorts each group in
    one task, so it is only used for groups that aren't hot. Hot groups are range-partitioned.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    # Hot keys and range bounds are found by sampling, so materialize the input first.
    if not group:
        with ScratchSpace(df.sparkSession) as scratch:
            return _add_running_aggregates_by_range(
                scratch.save(df), group, order, aggregates
            )
    df, metrics = materialize_with_metrics(df)
    running_window = Window.partitionBy(*group).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = {
        name: agg_fn(name).over(running_window)
        for name, (agg_fn, _) in aggregates.items()
    }
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_hash = xxhash64(*group)
    hashes = with_cached_count(df.select(group_hash.alias("hash")), metrics["n_rows"])
    hot_groups = (
        _find_hot_keys(hashes, ["hash"], n_partitions)
        if metrics["n_rows"] > MIN_HOT_ROWS
        else {}
    )
    if not hot_groups:
        return df.withColumns(window_exprs)
    is_hot = group_hash.isin(hot_groups["hash"])
    hot_df = _add_running_aggregates_by_range(
        df.where(is_hot), group, order, aggregates
    )
    return hot_df.unionByName(df.where(~is_hot).withColumns(window_exprs))


def _add_running_aggregates_by_range(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Implement ``add_running_aggregates`` for groups of any size.

    ``df`` must be materialized and already contain the value columns. It is range-partitioned
    evenly, and each partition of a group starts from an extra carry row that holds the aggregates
    of the preceding partitions.
    """
    keys = [*group, "_slice"]
    range_partitioned = df.repartitionByRange(*group, *order)
    with_partition_ids = materialize(
        range_partitioned.withColumns(
            {"_slice": spark_partition_id(), "_is_carry": lit(False)}
        )
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    preceding_window = Window.partitionBy(*group, "_is_carry").orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = (
        with_partition_ids.groupBy(*keys, "_is_carry")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            *keys,
            *(
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            ),
            (count("*").over(preceding_window) > 0).alias("_is_carry"),
        )
        .where("_is_carry")
    )

    running_window = Window.partitionBy(*keys).orderBy(desc("_is_carry"), *order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_partition_ids.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where(~col("_is_carry"))
        .drop("_slice", "_is_carry")
    )


def replicate_rows(df: DataFrame, max_copies: int | None) -> DataFrame:
    """Repeat each row ``n_copies`` times and drop that column, whose upper bound is ``max_copies``.

    Rows with very many copies are first split into chunks and repartitioned across all tasks.
    """
    n_copies, chunk_size = col("n_copies"), 1
    while chunk_size * MATCHES_PER_BLOCK < (max_copies or 0):
        chunk_size *= MATCHES_PER_BLOCK
    while chunk_size > 1:
        offsets = sequence(lit(0), n_copies - 1, lit(chunk_size))
        df = df.withColumn("_done", explode(offsets))
        df = df.withColumn("n_copies", least(n_copies - col("_done"), lit(chunk_size)))
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.drop("_done").repartition(n_partitions)
        chunk_size = chunk_size // MATCHES_PER_BLOCK
    return df.withColumn("n_copies", explode(sequence(lit(1), n_copies))).drop(
        "n_copies"
    )


def running_row_count() -> RunningAggregate:
    """Return a running aggregate that numbers rows from 1."""
    return F.sum, lit(1).cast("long")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to 1000, Spark also limits each group to ``k`` rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.withColumn("place", row_number).where(col("place") <= k)
    return ranked.withColumn("place", col("place").cast("long"))


def blocked_join(
    probes: DataFrame, postings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to materialized ``postings``, salting keys with many postings into small blocks.

    Adaptive query execution sizes tasks by their input. Replicating each probe to every block of
    its key keeps a task's output within a constant factor of its input.
    """
    keys = list(keys)
    n_blocks = ceil(count("*") / MATCHES_PER_BLOCK).alias("_n_blocks")
    hot_keys = materialize(
        postings.groupBy(*keys).agg(n_blocks).where(col("_n_blocks") > 1)
    )
    n_blocks = coalesce("_n_blocks", lit(1))

    def assign_blocks(df: DataFrame, block: Column) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .withColumn("_block", block)
            .drop("_n_blocks")
        )

    replicated_probes = assign_blocks(probes, explode(sequence(lit(0), n_blocks - 1)))
    salted_postings = assign_blocks(
        postings, pmod(xxhash64(*postings.columns), n_blocks)
    )
    return replicated_probes.join(salted_postings, [*keys, "_block"]).drop("_block")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a row would
    otherwise be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
