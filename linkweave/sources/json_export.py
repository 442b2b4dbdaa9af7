"""JSON Lines exports of a dump: one dataset of text files per table under a base folder."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkweave.functions.json_lines import MALFORMED, MISTYPED, is_blank, parse_line
from linkweave.operators.skew import running_row_count, add_running_aggregates
from linkweave.session import run_concurrently
from linkweave.sources.folders import Location
from linkweave.sources.inputs import (
    Dump,
    IncrementalInput,
    MissingDatasetError,
    growing_input,
    locate_dataset,
    read_input,
)
from linkweave.sources.schemas import DUMP_TABLES, INPUTS

MAX_DATASETS = 1000

_SUFFIX = ".jsonl"


def ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition if needed to use all cores; text compresses well but is slow to parse."""
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines if lines.rdd.getNumPartitions() >= n_cores else lines.repartition(n_cores)
    )


def write_lines_by_dataset(lines: DataFrame, base: Location) -> Location:
    """Write ``(dataset, raw_line)`` rows as JSON Lines files partitioned by dataset."""
    writer = lines.select("dataset", "raw_line").write.partitionBy("dataset")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(base.uri)
    return base


def prepare_export(
    input_root: str, base: Location, tables: Iterable[str] = DUMP_TABLES
) -> Location:
    """Return the folder containing the JSON Lines files for ``tables``.

    If ``input_root`` has a ``dump_lines`` dataset, the files are first written under ``base``.
    Otherwise ``input_root`` itself is returned.
    """
    try:
        lines = read_input(base.spark, input_root, "dump_lines")
    except MissingDatasetError:
        return Location(base.spark, str(input_root))
    return write_lines_by_dataset(lines.where(col("dataset").isin(*tables)), base)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``raw_line`` and add its typed fields and ``status`` (see ``parse_line``)."""
    # The generator blocks predicate pushdown, which would re-evaluate the parser in later filters.
    return lines.select("*", inline(array(parse_line(col("raw_line"), schema))))


def rejected(parsed_lines: DataFrame) -> DataFrame:
    """Return ``(line_id, raw_line, reason)`` for malformed or mistyped ``parse_lines`` rows."""
    invalid = parsed_lines.where(col("status").isin(MALFORMED, MISTYPED))
    return invalid.select("line_id", "raw_line", col("status").alias("reason"))


def read_typed(base: Location, name: str) -> DataFrame:
    """Read one table of the export with its declared schema.

    Blank lines are skipped, malformed lines become all-null rows, and mistyped values become null.
    """
    schema = DUMP_TABLES[name]
    lines = base.spark.read.text(_locate_table(base, name).uri).selectExpr(
        "value AS raw_line"
    )
    return parse_lines(lines.where(~is_blank(col("raw_line"))), schema).select(
        *schema.names
    )


def read_dump(base: Location) -> Dump:
    """Read all four dump tables with their declared schemas."""
    return Dump(*(read_typed(base, name) for name in Dump._fields))


def encode_folder_name(dataset: str) -> str:
    """Percent-encode a dataset name, including a leading ``.`` or ``_`` that would hide it."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(dataset, safe="")
    )


def find_datasets(folder: Location) -> dict[str, Location]:
    """Return the ``<dataset>.jsonl`` files or folders in ``folder``, keyed by dataset name."""
    jsonl_names = [name for name in folder.names() if name.endswith(_SUFFIX)]
    return {unquote(name.removesuffix(_SUFFIX)): folder / name for name in jsonl_names}


def prepare_datasets(input_root: str, base: Location) -> dict[str, Location]:
    """Return the location of every JSON Lines dataset in an export, regardless of name.

    A ``dump_lines`` input is first written out as ``<dataset>.jsonl`` under ``base``. Each output
    is a folder of part files, so tasks can write to it in parallel.
    """
    try:
        lines = read_input(base.spark, input_root, "dump_lines")
    except MissingDatasetError:
        if datasets := find_datasets(Location(base.spark, str(input_root))):
            return datasets
        raise
    names = [
        name for (name,) in lines.select("dataset").distinct().take(MAX_DATASETS + 1)
    ]
    if len(names) > MAX_DATASETS:
        raise ValueError(f"the export has more than {MAX_DATASETS} datasets")

    def write_dataset(name: str) -> None:
        dataset_lines = lines.where(col("dataset") == name).select("raw_line")
        dataset_lines.write.mode("overwrite").text(
            (base / f"{encode_folder_name(name)}{_SUFFIX}").uri
        )

    run_concurrently(base.spark, write_dataset, names)
    return {
        name: location
        for name, location in find_datasets(base).items()
        if name in names
    }


def open_incremental_lines(
    spark: SparkSession, input_root: str, name: str
) -> IncrementalInput:
    """Open an export containing table ``name`` as ``(line_id, dataset, raw_line)`` rows.

    Plain text files have no line IDs, so ``line_id`` is generated for them: the low 32 bits are the
    line number within the file, and the high bits are a hash of the file name.
    """
    try:
        return growing_input(spark, input_root, "dump_lines")
    except MissingDatasetError:
        dataset = _locate_table(Location(spark, str(input_root)), name)

    def read_lines(files: Sequence[str] | None) -> DataFrame:
        metadata_cols = (
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
        )
        lines = spark.read.text(list(files or [dataset.uri])).select(
            "value", *metadata_cols, monotonically_increasing_id().alias("order")
        )
        numbered = add_running_aggregates(
            lines,
            ["file_path"],
            ["file_block_start", "order"],
            number=running_row_count(),
        )
        line_id = shiftleft(pmod(xxhash64("file_name"), 2**31), 32) + col("number")
        return numbered.select(line_id, lit(name), "value").toDF(
            *INPUTS["dump_lines"].names
        )

    return IncrementalInput(dataset.file_versions(), read_lines)


def _locate_table(base: Location, name: str) -> Location:
    return locate_dataset(base, name, [f"dataset={name}", f"{name}{_SUFFIX}", name])
