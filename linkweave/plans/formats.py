"""Jobs that read dumps, convert them between Parquet and JSON Lines, and register SQL views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from linkweave.functions.json_lines import BLANK, LOADED, MALFORMED, MISTYPED
from linkweave.operators import links, profiles
from linkweave.plans.common import job
from linkweave.session import run_concurrently
from linkweave.sources import json_export, json_inference
from linkweave.sources.inputs import Dump, read_input
from linkweave.sources.schemas import DUMP_TABLES
from linkweave.sources.scratch import materialize
from linkweave.sources.workspace import Workspace

_ROWS_PER_NAMESPACE = """
    SELECT view_name, namespace, count(*) AS n_rows
    FROM (SELECT 'page' AS view_name, page_namespace AS namespace FROM page
          UNION ALL SELECT 'pagelinks', pl_from_namespace FROM pagelinks
          UNION ALL SELECT 'redirect', rd_namespace FROM redirect
          UNION ALL SELECT 'linktarget', lt_namespace FROM linktarget)
    GROUP BY view_name, namespace
"""


@job
def scan_parquet(
    spark: SparkSession, input_root: str, dataset: str = "wiki_page"
) -> DataFrame:
    """Read a Parquet dataset by name and validate it against its declared schema."""
    return read_input(spark, input_root, dataset)


@job
def register_views(
    spark: SparkSession, input_root: str, cache: bool = False
) -> DataFrame:
    """Register the four dump tables as SQL views and count each view's rows per namespace."""
    Dump.read(spark, input_root).as_views(cache)
    return spark.sql(_ROWS_PER_NAMESPACE)


@job
def sink_parquet(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write main-namespace pages to the ``main_pages`` Parquet dataset with the given save mode."""
    pages = links.filter_main_namespace_pages(
        read_input(spark, input_root, "wiki_page")
    )
    return Workspace(spark, workspace).store("main_pages", pages, mode)


@job
def sink_json(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    table: str = "page",
    single_file: bool = False,
) -> DataFrame:
    """Export one dump table as JSON Lines and read it back with its declared schema."""
    outputs = Workspace(spark, workspace, "json")
    outputs.store(
        table, read_input(spark, input_root, f"wiki_{table}"), single_file=single_file
    )
    return json_export.read_typed(outputs.root, table)


@job
def scan_json_typed(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    table: str = "page",
) -> DataFrame:
    """Read a table of a JSON Lines export with its declared schema, tolerating corrupt records."""
    export_dir = Workspace(spark, workspace).root / "export"
    return json_export.read_typed(
        json_export.prepare_export(input_root, export_dir, [table]), table
    )


@job
def scan_json_inferred(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Report the inferred fields and types of a JSON Lines export to detect schema drift."""
    export_dir = Workspace(spark, workspace).root / "export"
    tables = json_inference.read_inferred(
        spark, json_export.prepare_datasets(input_root, export_dir)
    )
    return profiles.profile_field_types(spark, tables)


@job
def jsonl_folder_ingest(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Convert a folder of JSON Lines files to Parquet, keeping all fields, and profile the output.

    Datasets are written under ``tables`` in the workspace. Datasets with no fields are skipped.
    """
    root = Workspace(spark, workspace).root
    datasets = json_export.prepare_datasets(input_root, root / "export")
    tables = json_inference.read_inferred(spark, datasets)

    def write_table(name: str) -> DataFrame:
        outputs = Workspace(tables[name].sparkSession, (root / "tables").uri)
        return outputs.store(json_export.encode_folder_name(name), tables[name])

    return profiles.profile_values(
        spark, dict(zip(tables, run_concurrently(spark, write_table, tables)))
    )


@job
def json_to_parquet_ingest(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Convert a JSON Lines export to a typed Parquet dump and count lines by table and status.

    The workspace can then be used as the input root of any job that reads a dump. Rejected lines
    are written to its ``quarantine`` dataset with the rejection reason.
    """
    outputs = Workspace(spark, workspace)
    status = col("status")
    status_values = BLANK, MALFORMED, MISTYPED, LOADED
    counts = [count_if(status == value).alias(f"n_{value}") for value in status_values]

    def ingest_table(name: str) -> DataFrame:
        schema = DUMP_TABLES[name]
        lines = json_export.open_incremental_lines(spark, input_root, name).read(None)
        table_lines = json_export.ensure_min_partitions(
            lines.where(col("dataset") == name)
        )
        rejected_text = when(status != LOADED, col("raw_line"))
        parsed = json_export.parse_lines(table_lines, schema).withColumn(
            "raw_line", rejected_text
        )
        parsed = materialize(parsed)
        outputs.store(
            f"wiki_{name}", parsed.where(status == LOADED).select(*schema.names)
        )
        outputs.store(f"quarantine/dataset={name}", json_export.rejected(parsed))
        return parsed.agg(
            lit(name).alias("dataset"), count("*").alias("n_lines"), *counts
        )

    return reduce(DataFrame.union, run_concurrently(spark, ingest_table, DUMP_TABLES))
