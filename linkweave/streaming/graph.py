"""Streaming queries that incrementally maintain mutual pairs and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, greatest, least, when
from pyspark.sql.streaming import DataStreamWriter

from linkweave.operators.changes import merge_components
from linkweave.operators.components import connected_components
from linkweave.operators.graphs import drop_self_loops
from linkweave.operators.links import LinkResolver
from linkweave.sources.keyed_table import KeyedTable
from linkweave.sources.scratch import ScratchSpace
from linkweave.streaming.sinks import BatchLog, upsert_into

_ASCENDS, _DESCENDS = 1, 2


def resolve_links(
    pagelinks: DataFrame, resolver: LinkResolver, edge_log: BatchLog
) -> DataStreamWriter:
    """Resolve each batch of raw links to ``(src, dst)`` edges and append them to ``edge_log``.

    This runs as a separate query because stateful queries can't use adaptive query execution.
    Without it, the join would be skewed, with all links to a popular target in a single task.
    """

    def append_edges(batch_df: DataFrame, batch_id: int) -> None:
        edge_log.append(drop_self_loops(resolver.edges(batch_df)), batch_id)

    return pagelinks.writeStream.foreachBatch(append_edges)


def emit_mutual_pairs(edges: DataFrame, pair_log: BatchLog) -> DataStreamWriter:
    """Append ``(page_a, page_b)`` to ``pair_log`` as soon as both link directions have been seen.

    The only state is a bitmask of the directions seen per pair. A duplicate link re-emits a mutual
    pair, so pairs written by earlier batches are removed with an anti join.
    """

    def append_new_pairs(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch so its state is committed even if the join skips rows.
        with ScratchSpace(pair_log.root.spark) as scratch:
            incoming = scratch.save(batch_df)
            existing = pair_log.read_before(batch_id, batch_df.schema)
            pair_log.append(
                incoming.join(existing, incoming.columns, "left_anti"), batch_id
            )

    pair_key = least("src", "dst").alias("page_a"), greatest("src", "dst").alias(
        "page_b"
    )
    direction = when(col("src") < col("dst"), _ASCENDS).otherwise(_DESCENDS)
    pair_state = (
        drop_self_loops(edges)
        .groupBy(*pair_key)
        .agg(bit_or(direction).alias("directions"))
    )
    mutual_pairs = pair_state.where(col("directions") == _ASCENDS + _DESCENDS).drop(
        "directions"
    )
    return mutual_pairs.writeStream.outputMode("update").foreachBatch(append_new_pairs)


def track_components(pairs: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain ``(pageid, component_id)`` for all ``(page_a, page_b)`` pairs seen so far."""

    def compute_label_updates(batch_df: DataFrame) -> DataFrame:
        edges = batch_df.select("page_a", "page_b").toDF("src", "dst")
        if not table.exists():
            labels = connected_components(edges)
        else:
            labels = merge_components(
                table.read().withColumnRenamed("pageid", "vertex"), edges
            )
        return labels.withColumnRenamed("vertex", "pageid")

    return upsert_into(table, pairs, compute_label_updates)
