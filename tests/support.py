"""Helpers for building inputs and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from linkweave.cli import get_all_jobs
from linkweave.plans.articles_sql import ARTICLE_GRAPH_CTES
from linkweave.plans.common_sql import build_query
from linkweave.plans.links_sql import MUTUAL_LINKS
from linkweave.sources.schemas import INPUTS
from linkweave.sources.scratch import materialize

# Force small inputs to use the query plans of large ones: shuffle joins over many partitions.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_job_queries() -> dict[str, str]:
    """Return the reference SQL query for each job that has one, keyed by job name."""
    queries = {}
    for name, job in get_all_jobs().items():
        try:
            queries[name] = getattr(
                import_module(f"{job.__module__}_sql"), name.upper()
            )
        except (ModuleNotFoundError, AttributeError):
            continue
    return queries


def write_inputs(root: Path, **tables: Iterable[tuple]) -> str:
    """Write every input dataset as Parquet under ``root``; omitted datasets are written empty."""
    root.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUTS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


def run_sql(input_root: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input datasets under ``input_root``."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.read_parquet(f"{input_root}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as epoch microseconds."""
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in _to_arrow(data).columns
    )
    records = zip(*(column.to_pylist() for column in columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(result: DataFrame | pa.Table, input_root: str, sql: str) -> None:
    """Assert that the result matches the query's column names, types and rows, ignoring row order."""
    actual = _to_arrow(result)
    expected = run_sql(input_root, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def create_materialized_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from the rows and materialize it across several files."""
    return materialize(spark.createDataFrame(list(rows), schema).coalesce(3))


def create_edge_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return create_materialized_df(spark, edges, "src long, dst long")


def create_vertex_df(spark: SparkSession, vertices: Iterable[int]) -> DataFrame:
    return create_materialized_df(spark, zip(vertices), "vertex long")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file the local session has on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every stage run in the block.

    In a long session, the status store evicts skipped stages first, then the earliest completed.
    As long as it retains a stage that completed before the block, any of the block's stages that
    are missing must have been skipped.
    """
    context, stages = spark.sparkContext._jsc.sc(), []
    spark.range(1, numPartitions=1).collect()
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        try:
            stages.append(store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    assert store.lastStageAttempt(first_stage_id - 1).numCompleteTasks() == 1


def query_mutual_pairs(input_root: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(input_root, MUTUAL_LINKS))


def query_article_graph(input_root: str) -> tuple[list[tuple], list[int]]:
    """Return the sorted edges and vertices of the article graph, computed with the reference SQL."""
    edges = collect_sorted_rows(
        run_sql(input_root, build_query(ARTICLE_GRAPH_CTES, "FROM article_edges"))
    )
    articles = collect_sorted_rows(
        run_sql(input_root, build_query(ARTICLE_GRAPH_CTES, "FROM articles"))
    )
    return edges, [article for (article,) in articles]
