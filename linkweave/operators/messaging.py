"""Iterative message passing along fixed edges, used by the iterative graph operators.

A step joins a vertex table to the edges and aggregates the messages by receiver. Three
optimizations keep repeated steps cheap:

* The edges are partitioned and sorted by sender once and cached on top of a materialized copy. Each
  aggregation leaves the vertex table co-partitioned with them, so a step shuffles only its
  messages, after map-side combining.
* Every vertex also sends a message to itself. A step therefore reads the vertex table once, and
  several steps fit into one Spark job before a reliable checkpoint truncates the lineage.
* The edges of a sender too large for one task are salted across several, and its row of the vertex
  table is replicated to each of them.

A job's messages stay on disk until its checkpoint is complete, so large steps run as separate jobs.
"""

import math
from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkweave.operators.graphs import make_self_loops
from linkweave.session import clone_session
from linkweave.sources.scratch import ScratchSpace

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_JOB = 4
MIN_EDGES_PER_TASK = 40_000
MAX_MESSAGE_BYTES_PER_TASK = 256 << 20
MAX_MESSAGE_BYTES_PER_JOB = 8 << 30

_PLAIN_MESSAGE_BYTES = 32
_SHARDS_PER_TASK = 8
_CANDIDATES_PER_PARTITION = 64

# Adaptive execution and broadcast joins would break co-partitioning; salting handles skew.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_iteration_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with settings that preserve partitioning across iterations."""
    return clone_session(spark, _LOOP_SETTINGS)


def find_partition_keys(spark: SparkSession, n_partitions: int) -> list[int]:
    """Return, for each of ``n_partitions`` partitions, an int key that hashes to it.

    Consecutive integer keys would leave a third of the partitions empty and overload others.
    """
    if n_partitions == 1:
        return [0]
    candidates = spark.range(_CANDIDATES_PER_PARTITION * n_partitions, numPartitions=1)
    key = col("id").cast("int")
    partition_keys = candidates.groupBy(pmod(F.hash(key), n_partitions)).agg(F.min(key))
    return [key for _, key in sorted(partition_keys.collect())]


def own_value(column: str) -> Column:
    """Return an aggregate that extracts ``column`` from a vertex's message to itself."""
    return F.max(when(col("is_own"), col(column)))


def received_value(value: Column) -> Column:
    """Return ``value`` for messages from other vertices, and null for self-messages."""
    return when(~col("is_own"), value)


class MessagePassingGraph:
    """Edges partitioned for message passing. Use it as a context manager to release its storage.

    ``edges`` must have no self-loops, and ``vertices`` must list each endpoint once. Extra columns
    of ``edges`` are included in the messages. Tasks are sized by ``message_bytes``, the approximate
    payload per edge in one step.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        message_bytes: int = _PLAIN_MESSAGE_BYTES,
    ):
        self._caller = edges.sparkSession
        session = create_iteration_session(self._caller)
        self._scratch = ScratchSpace(session)
        self._states = ScratchSpace(session)
        routes, stats = self._scratch.save_measured(
            edges.unionByName(make_self_loops(vertices), allowMissingColumns=True)
        )
        n_cores = session.sparkContext.defaultParallelism
        step_bytes = max(1, stats["n_rows"] * message_bytes)
        self._steps_per_job = max(
            1, min(STEPS_PER_JOB, MAX_MESSAGE_BYTES_PER_JOB // step_bytes)
        )
        self._n_tasks = n_tasks = _choose_task_count(step_bytes, n_cores)
        session.conf.set("spark.sql.shuffle.partitions", n_tasks)

        self._hubs = (
            self._find_hubs(routes, stats["n_rows"] / n_tasks) if n_tasks > 1 else None
        )
        self._keys = ["src"] if self._hubs is None else ["src", "shard"]
        self._routes = self._lay_out(routes).persist()
        flagged_routes = self._routes.withColumn("is_own", col("src") == col("dst"))
        self._inbox = flagged_routes.withColumnRenamed("dst", "vertex")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()
        self._scratch.keep_only()
        self._states.keep_only()

    @property
    def vertices(self) -> DataFrame:
        """The vertex table from which to build an initial state."""
        return self._inbox.where("is_own").select(col("src").alias("vertex"))

    def out_degrees(self) -> DataFrame:
        """Return ``vertices`` with each vertex's out-degree as ``degree``."""
        by_sender = self._routes.groupBy(col("src").alias("vertex"))
        return by_sender.agg((count("*") - 1).alias("degree"))

    def load(self, state: DataFrame) -> DataFrame:
        """Materialize the caller's vertex table in the iteration session."""
        return self._scratch.save(state)

    def unload(self, result: DataFrame) -> DataFrame:
        """Materialize a result in the caller's session."""
        return ScratchSpace(self._caller).save(result)

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row of ``state`` along its vertex's outgoing edges, and to the vertex itself.

        In the messages, ``vertex`` is the receiver, ``src`` is the sender, and ``is_own`` flags
        self-messages.
        """
        senders = state.withColumnRenamed("vertex", "src")
        if self._hubs is not None:
            senders = self._sharded(senders, lambda n: explode(sequence(lit(0), n - 1)))
        return self._inbox.join(senders, self._keys)

    def send_bundles(self, bundles: DataFrame, key: str, *kept: DataFrame) -> DataFrame:
        """Send many values along each edge as one message, for the receiver to sum by ``key``.

        Besides ``vertex``, a bundle has parallel arrays: ``key`` and the values. Bundles in
        ``kept`` go to their own vertex only. The result has one row per array element, with null
        for value columns missing from its bundle, and is partitioned by receiver. Values sent to a
        hub are pre-aggregated before they are shuffled to its task.
        """
        messages = self.send(bundles).where(~col("is_own")).select(*bundles.columns)
        if self._hubs is not None:
            hubs = broadcast(self._hubs.select(col("src").alias("vertex")))
            value_cols = bundles.drop("vertex", key).columns
            hub_groups = _explode_bundles(
                messages.join(hubs, "vertex", "left_semi")
            ).groupBy("vertex", key)
            hub_sums = hub_groups.agg(
                *(array(F.sum(name)).alias(name) for name in value_cols)
            )
            messages = messages.join(hubs, "vertex", "left_anti")
            messages = messages.unionByName(hub_sums.withColumn(key, array(key)))
        for local_bundles in kept:
            messages = messages.unionByName(local_bundles, allowMissingColumns=True)
        return _explode_bundles(messages.repartition("vertex"))

    def step(self, *aggregates: Column, only_if: Column | None = None) -> Step:
        """Build a step that sends a state and computes the next from ``aggregates`` per receiver.

        ``only_if`` filters the messages to other vertices; self-messages are always sent.
        """
        should_send = lit(True) if only_if is None else col("is_own") | only_if
        return (
            lambda state: self.send(state)
            .where(should_send)
            .groupBy("vertex")
            .agg(*aggregates)
        )

    def advance(
        self,
        state: DataFrame,
        step: Step,
        n_steps: int = STEPS_PER_JOB,
        **metrics: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Apply ``step`` ``n_steps`` times; return the checkpointed state and ``metrics`` over it.

        A state's checkpoint is removed as soon as the next one is complete.
        """
        while True:
            for _ in range(min(n_steps, self._steps_per_job)):
                state = step(state)
            state, stats = self._states.checkpoint(state, **metrics)
            self._states.keep_only(state)
            n_steps -= self._steps_per_job
            if n_steps <= 0:
                return state, stats

    def until_stable(self, state: DataFrame, step: Step) -> DataFrame:
        """Apply ``step`` until the boolean column ``changed`` is false for every vertex."""
        while True:
            state, stats = self.advance(state, step, n_changed=count_if("changed"))
            if not stats["n_changed"]:
                return state

    def _lay_out(self, routes: DataFrame) -> DataFrame:
        if self._hubs is not None:
            routes = self._sharded(
                routes, lambda n_shards: pmod(xxhash64("dst"), n_shards)
            )
        return routes.repartition(self._n_tasks, *self._keys).sortWithinPartitions(
            *self._keys
        )

    def _find_hubs(self, routes: DataFrame, edges_per_task: float) -> DataFrame | None:
        """Find senders with more edges than the average task; there are fewer of them than tasks."""
        n_shards = ceil(_SHARDS_PER_TASK * count("*") / edges_per_task).alias(
            "n_shards"
        )
        hubs, stats = self._scratch.save_measured(
            routes.groupBy("src")
            .agg(n_shards)
            .where(col("n_shards") > _SHARDS_PER_TASK)
        )
        return hubs if stats["n_rows"] else None

    def _sharded(self, df: DataFrame, shard: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(broadcast(self._hubs), "src", "left")
        return joined.withColumn("shard", shard(coalesce("n_shards", lit(1)))).drop(
            "n_shards"
        )


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    array_cols = bundles.drop("vertex").columns
    filled = bundles.withColumns({name: coalesce(name, array()) for name in array_cols})
    return filled.select("vertex", inline(arrays_zip(*array_cols)))


def _choose_task_count(n_bytes: int, n_cores: int) -> int:
    """Return a task count that bounds task size and uses all cores if there is enough work."""
    parallelism = min(n_cores, n_bytes // (MIN_EDGES_PER_TASK * _PLAIN_MESSAGE_BYTES))
    return max(1, parallelism, math.ceil(n_bytes / MAX_MESSAGE_BYTES_PER_TASK))
