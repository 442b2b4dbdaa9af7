"""Iterative aggregation over a fixed edge set, as sparse block matrix by dense matrix products.

Vertices are hash-partitioned into blocks, and the edges between two blocks form a tile. A tile's
edges are grouped once into bundles, keyed by the endpoint with the higher degree in that tile, and
both blocks store an index of their vertices in each bundle. Each step then shuffles one message per
tile, with one value per bundle and no vertex IDs. A high-degree vertex is in one bundle per tile,
so its edges are processed by its neighbors' blocks, which avoids task skew.

While the tiles are being built, edges are stored and shuffled as sorted, compressed runs.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from linkweave.operators import messaging
from linkweave.sources.scratch import ScratchSpace

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_VALUES_PER_BLOCK = 1 << 24
EDGES_PER_SORT = 1 << 19

# Spark reads thousands of rows per batch, so each run must stay small.
MAX_EDGES_PER_RUN = 1 << 12

# Runs are keyed by tile group, because per-tile runs would be too short in a large matrix.
_GROUPS_PER_BLOCK = 8

# The edge endpoints that send messages in a step.
FORWARD = ("src",)
BACKWARD = ("dst",)
BOTH_WAYS = ("src", "dst")

# A row with a null peer holds data for the block's own vertices.
_ADDRESS = {"block": pa.int32(), "peer": pa.int32(), "end": pa.string()}
_ARRAYS = "ids", "places", "lengths", "far_lengths", "traits"
_LAYOUT = pa.schema(_ADDRESS | dict.fromkeys(_ARRAYS, pa.binary()))
_PARCEL = pa.schema(
    _ADDRESS | {"values": pa.binary(), "figures": pa.list_(pa.float64())}
)
_RUN_ARRAYS = dict.fromkeys(["tiles", "src_gaps", "dst"], pa.binary())
_RUN = pa.schema({"group": pa.int64(), "n_edges": pa.int64()} | _RUN_ARRAYS)

UpdateFn = Callable[[np.ndarray], tuple[np.ndarray, Sequence[float]]]


class VertexBlock(NamedTuple):
    """Static attributes of a block's vertices, as single-column arrays."""

    weight: np.ndarray
    out_degree: np.ndarray
    in_degree: np.ndarray


class Step(NamedTuple):
    """One matrix multiplication. The state is an array with one row per vertex in a block.

    The output of ``send(vertices, state)`` is summed at the opposite edge endpoints, and the next
    state is ``merge(vertices, sums, state)``. ``merge`` receives the previous state only if
    ``remembers`` is set. That state is first reduced by ``summary``, since it is shuffled too.
    """

    senders: tuple[str, ...]
    send: Callable[[VertexBlock, np.ndarray], np.ndarray]
    merge: Callable[[VertexBlock, np.ndarray, np.ndarray | None], np.ndarray]
    remembers: bool = False
    summary: Callable[[np.ndarray], np.ndarray] = np.asarray


class LinkMatrix:
    """A block-partitioned adjacency matrix. Use as a context manager to release its storage.

    ``edges`` is evaluated once. ``vertices`` must contain each edge endpoint exactly once, with an
    optional ``weight`` column (default 1). Blocks are sized for states with ``width`` columns.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame, width: int = 1):
        self._caller = edges.sparkSession
        session = messaging.create_iteration_session(self._caller)
        self._scratch = ScratchSpace(session)
        self._states = ScratchSpace(session)
        weight = col("weight") if "weight" in vertices.columns else lit(1.0)
        with ScratchSpace(self._caller) as staging:
            vertices, vertex_stats = staging.save_measured(
                vertices.select("vertex", weight.alias("weight"))
            )
            # Tiling depends on the edge count, so use a single tile until the count is known.
            untiled_runs = _encode_edges(edges, tile=lit(0), n_groups=1)
            untiled_runs, edge_stats = staging.save_measured(
                untiled_runs, n_edges=F.sum("n_edges")
            )
            n_values = width * ((edge_stats["n_edges"] or 0) + vertex_stats["n_rows"])
            n_cores = session.sparkContext.defaultParallelism
            target_parallelism = min(n_cores, n_values // messaging.MIN_EDGES_PER_TASK)
            self._n_blocks = max(
                1, target_parallelism, math.ceil(n_values / MAX_VALUES_PER_BLOCK)
            )
            tile = self._block("src").cast("long") * self._n_blocks + self._block("dst")
            runs = _encode_edges(
                _decode_edges(untiled_runs), tile, _GROUPS_PER_BLOCK * self._n_blocks
            )
            schema = from_arrow_schema(_LAYOUT)
            bundles = runs.groupBy("group").applyInArrow(
                _make_bundler(self._n_blocks), schema
            )
            vertices_by_block = vertices.withColumn(
                "block", self._block("vertex")
            ).groupBy("block")
            layout = vertices_by_block.cogroup(bundles.groupBy("block")).applyInArrow(
                _index_block_vertices, schema
            )
            saved_layout = self._scratch.save(layout)
        session.conf.set("spark.sql.shuffle.partitions", self._n_blocks)
        # Each row holds entire arrays, so use small batches for reading and caching.
        session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 8)
        session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", 8)
        self._layout = self._dealt(saved_layout).sortWithinPartitions("block").persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._layout.unpersist()
        self._scratch.keep_only()
        self._states.keep_only()

    def weights(self) -> DataFrame:
        """Return a single-column state containing the vertex weights."""

        def init_state(layout: pa.Table) -> pa.Table:
            block_row, vertices, _ = _parse_layout(layout)
            state = {
                "block": block_row["block"],
                "values": _compress_array(vertices.weight),
            }
            return pa.Table.from_pylist([state], _PARCEL)

        block_rows = self._blocks().where(isnull("peer")).groupBy("block")
        return block_rows.applyInArrow(init_state, from_arrow_schema(_PARCEL))

    def load(self, vectors: DataFrame, width: int) -> DataFrame:
        """Sum ``(vertex, vector)`` rows by vertex into a state, ignoring unknown vertices."""

        def build_state(layout: pa.Table, rows: pa.Table) -> pa.Table:
            if not layout:
                return _PARCEL.empty_table()
            block_row, _, _ = _parse_layout(layout)
            ids = _decompress_array(block_row["ids"])
            input_ids = rows["vertex"].to_numpy()
            values = (
                rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            )
            state = np.zeros((len(ids), width))
            is_known = np.isin(input_ids, ids)
            np.add.at(
                state, np.searchsorted(ids, input_ids[is_known]), values[is_known]
            )
            return pa.Table.from_pylist(
                [{"block": block_row["block"], "values": _compress_array(state)}],
                _PARCEL,
            )

        saved_vectors = self._scratch.save(vectors.select("vertex", "vector"))
        return self._per_block(
            saved_vectors.withColumn("block", self._block("vertex")),
            build_state,
            _PARCEL,
        )

    def unload(self, state: DataFrame) -> DataFrame:
        """Materialize a state as ``(vertex, vector)`` rows in the caller's session."""
        schema = pa.schema({"vertex": pa.int64(), "vector": pa.list_(pa.float64())})

        def decode_state(layout: pa.Table, rows: pa.Table) -> pa.Table:
            ids = _decompress_array(_parse_layout(layout)[0]["ids"])
            values = _decompress_array(rows["values"][0].as_py())
            vectors = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
            return pa.table([ids, vectors], schema=schema)

        return ScratchSpace(self._caller).save(
            self._per_block(state, decode_state, schema)
        )

    def advance(
        self,
        state: DataFrame,
        steps: Sequence[Step],
        finalize: UpdateFn = lambda state: (state, ()),
        rounding: float = 0.0,
        **metrics: Callable[[Column], Column],
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run a few ``steps`` in one job and return the checkpointed state and its ``metrics``.

        ``finalize`` maps a block's final state to the array to store and one input value for each
        aggregate function in ``metrics``. ``rounding`` is the relative error allowed each time
        values are sent or stored. The previous checkpoint is deleted once the new one is complete.
        """
        for prev_step, next_step in zip([None, *steps], [*steps, None]):
            state = self._per_block(
                state,
                _make_superstep(prev_step, next_step, finalize, rounding),
                _PARCEL,
            )
        agg_exprs = {
            name: metrics[name](col("figures")[i]) for i, name in enumerate(metrics)
        }
        state, metric_values = self._states.checkpoint(state, **agg_exprs)
        self._states.keep_only(state)
        return state, metric_values

    def _block(self, vertex: str) -> Column:
        return pmod(xxhash64(col(vertex).cast("long")), self._n_blocks).cast("int")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")

    def _blocks(self) -> DataFrame:
        """Return the layout with fresh column IDs, since it appears many times in one plan."""
        return self._layout.toDF(*_LAYOUT.names)

    def _per_block(self, df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        cogrouped = (
            self._blocks().groupBy("block").cogroup(self._dealt(df).groupBy("block"))
        )
        return cogrouped.applyInArrow(func, from_arrow_schema(schema))


def _encode_edges(edges: DataFrame, tile: Column, n_groups: int) -> DataFrame:
    """Encode edges as compressed runs, assigning all edges of a tile to the same group."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= EDGES_PER_SORT:
                yield _pack_runs(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_runs(pa.Table.from_batches(buffer))

    columns = pmod(xxhash64(tile), n_groups), tile, col("src"), col("dst")
    keyed_edges = edges.select(*(column.cast("long") for column in columns))
    return keyed_edges.toDF("group", "tile", "src", "dst").mapInArrow(
        encode_batches, from_arrow_schema(_RUN)
    )


def _decode_edges(runs: DataFrame) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, *endpoints in _unpack_runs(batch):
                yield pa.record_batch(endpoints, names=["src", "dst"])

    return runs.mapInArrow(decode_batches, "src long, dst long")


def _pack_runs(edges: pa.Table) -> pa.RecordBatch:
    """Pack edges into runs by group. Sorting keeps the source ID deltas small within a tile."""
    columns = [column.to_numpy() for column in edges.columns]
    order = np.lexsort(columns[2::-1])
    groups, tiles, src, dst = (column[order] for column in columns)
    runs = [
        {"group": group, "n_edges": len(src[run]), "tiles": _compress_array(tiles[run])}
        | {
            "src_gaps": _compress_array(np.diff(src[run], prepend=0)),
            "dst": _compress_array(dst[run]),
        }
        for group, run in _iter_key_slices(groups, MAX_EDGES_PER_RUN)
    ]
    return pa.RecordBatch.from_pylist(runs, _RUN)


def _unpack_runs(runs: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the tile, source and destination arrays of each run."""
    for compressed in zip(*(runs[name] for name in _RUN_ARRAYS)):
        tiles, src_deltas, dst = (
            _decompress_array(array.as_py()) for array in compressed
        )
        yield tiles, np.cumsum(src_deltas), dst


def _iter_key_slices(keys: np.ndarray, max_length: int) -> Iterator[tuple[int, slice]]:
    """Split sorted ``keys`` into single-key slices of at most ``max_length`` elements."""
    for key_start, key_end in pairwise(
        [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
    ):
        for start in range(key_start, key_end, max_length):
            yield int(keys[start]), slice(start, min(start + max_length, key_end))


def _make_bundler(n_blocks: int) -> Callable[[pa.Table], pa.Table]:
    def bundle_runs(runs: pa.Table) -> pa.Table:
        edges_by_tile = defaultdict(list)
        for tiles, src, dst in _unpack_runs(runs):
            for tile, tile_slice in _iter_key_slices(tiles, len(tiles)):
                edges_by_tile[tile].append(np.stack([src[tile_slice], dst[tile_slice]]))
        return pa.concat_tables(
            _bundle_edges(*np.hstack(edges_by_tile.pop(tile)), divmod(tile, n_blocks))
            for tile in sorted(edges_by_tile)
        )

    return bundle_runs


def _bundle_edges(
    src: np.ndarray, dst: np.ndarray, blocks: tuple[int, int]
) -> pa.Table:
    """Return a row for each side of a tile, with its ``ids`` in bundle order and bundle lengths."""
    is_keyed_by_src = _frequencies(src) > _frequencies(dst)
    src_keys, fan_out, dst_members = _group_by_key(
        src[is_keyed_by_src], dst[is_keyed_by_src]
    )
    dst_keys, fan_in, src_members = _group_by_key(
        dst[~is_keyed_by_src], src[~is_keyed_by_src]
    )
    ids = np.append(src_keys, src_members), np.append(dst_members, dst_keys)
    lengths = (
        _compress_array(np.append(np.ones_like(fan_out), fan_in)),
        _compress_array(np.append(fan_out, np.ones_like(fan_in))),
    )
    rows = [
        {
            "block": blocks[i],
            "peer": blocks[1 - i],
            "end": endpoint,
            "ids": _compress_array(ids[i]),
        }
        | {"lengths": lengths[i], "far_lengths": lengths[1 - i]}
        for i, endpoint in enumerate(BOTH_WAYS)
    ]
    return pa.Table.from_pylist(rows, _LAYOUT)


def _frequencies(ids: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    return counts[inverse]


def _group_by_key(
    keys: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys, counts.astype(np.int32), members[np.lexsort((members, keys))]


def _index_block_vertices(vertices: pa.Table, bundles: pa.Table) -> pa.Table:
    """Replace the vertex IDs in a block's bundles with block-local indices and compute degrees."""
    vertices = vertices.sort_by("vertex")
    ids = vertices["vertex"].to_numpy().astype(np.int64)
    degrees = {endpoint: np.zeros((len(ids), 1)) for endpoint in BOTH_WAYS}
    rows = bundles.to_pylist()
    for row in rows:
        row["places"] = _compress_array(
            np.searchsorted(ids, _decompress_array(row.pop("ids"))).astype(np.int32)
        )
        _scatter_add(
            degrees[row["end"]],
            row,
            _decompress_array(row.pop("far_lengths"))[:, None].astype(float),
        )
    vertex_attrs = np.column_stack([vertices["weight"].to_numpy(), *degrees.values()])
    block_row = {
        "block": vertices["block"][0].as_py(),
        "ids": _compress_array(ids),
        "traits": _compress_array(vertex_attrs),
    }
    return pa.Table.from_pylist([block_row, *rows], _LAYOUT)


def _parse_layout(layout: pa.Table) -> tuple[dict, VertexBlock, dict[tuple, dict]]:
    """Return a block's own row, its vertex attributes, and its bundles keyed by ``(peer, end)``."""
    rows = {(row["peer"], row["end"]): row for row in layout.to_pylist()}
    block_row = rows.pop((None, None))
    return (
        block_row,
        VertexBlock(*np.hsplit(_decompress_array(block_row["traits"]), 3)),
        rows,
    )


def _make_superstep(
    prev_step: Step | None, next_step: Step | None, finalize: UpdateFn, rounding: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block UDF that finishes one step and starts the next between two shuffles."""

    def run_superstep(layout: pa.Table, messages: pa.Table) -> pa.Table:
        block_row, vertices, bundles = _parse_layout(layout)
        state = sums = None
        # Sum in a fixed order so that results are deterministic across task retries.
        messages = messages.sort_by([("peer", "ascending"), ("end", "ascending")])
        for peer, endpoint, payload in zip(
            messages["peer"], messages["end"], messages["values"]
        ):
            values = _decompress_array(payload.as_py())
            if not peer.is_valid:
                state = values
                continue
            if sums is None:
                sums = np.zeros((len(vertices.weight), values.shape[1]), order="F")
            _scatter_add(sums, bundles[peer.as_py(), endpoint.as_py()], values)
        if prev_step:
            sums = np.zeros_like(vertices.weight) if sums is None else sums
            state = prev_step.merge(vertices, sums, state)
        state, block_metrics = (state, ()) if next_step else finalize(state)
        rows = []
        if not next_step or next_step.remembers:
            compressed_state = _compress_array(
                next_step.summary(state) if next_step else state, rounding
            )
            rows.append(
                {
                    "block": block_row["block"],
                    "values": compressed_state,
                    "figures": list(block_metrics),
                }
            )
        if next_step:
            outgoing_values = next_step.send(vertices, state)
            for (peer, endpoint), row in bundles.items():
                if endpoint in next_step.senders:
                    peer_endpoint = "dst" if endpoint == "src" else "src"
                    address = {
                        "block": peer,
                        "peer": block_row["block"],
                        "end": peer_endpoint,
                    }
                    rows.append(
                        {
                            **address,
                            "values": _compress_array(
                                _gather_sums(outgoing_values, row), rounding
                            ),
                        }
                    )
        return pa.Table.from_pylist(rows, _PARCEL)

    return run_superstep


def _gather_sums(values: np.ndarray, bundles: dict) -> np.ndarray:
    """Sum the vertex ``values`` within each bundle."""
    lengths = _decompress_array(bundles["lengths"])
    return np.add.reduceat(
        values[_decompress_array(bundles["places"])], np.cumsum(lengths) - lengths
    )


def _scatter_add(sums: np.ndarray, bundles: dict, values: np.ndarray) -> None:
    """Add each bundle's ``values`` to the ``sums`` of its vertices, in place."""
    indices = _decompress_array(bundles["places"])
    lengths = _decompress_array(bundles["lengths"])
    for sum_column, value_column in zip(sums.T, values.T):
        np.add.at(sum_column, indices, np.repeat(value_column, lengths))


def _compress_array(array: np.ndarray, rounding: float = 0.0) -> bytes:
    """Compress an array by byte plane, rounding doubles within a relative error of ``rounding``."""
    flat = array.ravel("F")
    if n_dropped_bits := int(math.log2(max(rounding * 2**53, 1))):
        flat = (
            (flat.view(np.uint64) + (1 << n_dropped_bits - 1))
            >> n_dropped_bits
            << n_dropped_bits
        )
    byte_planes = flat.view(np.uint8).reshape(-1, array.itemsize).T
    header = " ".join(map(str, [array.dtype, *array.shape])).encode()
    frames = (
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes
    )
    return b"".join([header, b"\n", *frames])


def _decompress_array(compressed: bytes) -> np.ndarray:
    header, _, frames = compressed.partition(b"\n")
    dtype, *shape = header.decode().split()
    byte_planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(frames), "zstd").read(), np.uint8
    )
    flat = np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1).view(
        dtype
    )
    return flat.reshape(list(map(int, shape)), order="F")
