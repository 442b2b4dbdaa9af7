"""Validate the rows of a dump for key uniqueness and referential integrity.

Each row is assigned the first matching outcome:

* ``incomplete``: a column required for link resolution is null.
* ``repeat``: the row duplicates another on all required columns; only that one is checked further.
* ``conflict``: another row has the same id, or another page has the same name.
* ``dangling``: a link or redirect references a page or link target that is missing or rejected.
* ``kept``: the row passes all checks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from linkweave.operators.quality import REQUIRED
from linkweave.operators.skew import Lookup, replicate_rows, salted_join
from linkweave.session import run_concurrently
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize, materialize_with_metrics

KEPT = "kept"

_UNIQUE_KEYS = {
    "page": [["page_id"], ["page_title", "page_namespace"]],
    "pagelinks": [],
    "redirect": [["rd_from"]],
    "linktarget": [["lt_id"]],
}


def classify_rows(dump: Dump) -> Dump:
    """Return each table's complete, deduplicated rows with their ``outcome``, materialized.

    ``n_copies`` counts a row's duplicates, and is null if any of them differs in any column.
    """
    spark = dump.page.sparkSession

    def classify_table(task: tuple[str, list[DataFrame]]) -> DataFrame:
        return _judge(task[0], getattr(dump, task[0]), task[1])

    page, linktarget = run_concurrently(
        spark, classify_table, [("page", []), ("linktarget", [])]
    )
    page_ids = kept(page).select("page_id")
    page_names = kept(page).select("page_title", "page_namespace")
    dependent_tasks = [
        (
            "pagelinks",
            [
                page_ids.toDF("pl_from"),
                kept(linktarget).select("lt_id").toDF("pl_target_id"),
            ],
        ),
        (
            "redirect",
            [page_ids.toDF("rd_from"), page_names.toDF("rd_title", "rd_namespace")],
        ),
    ]
    return Dump(
        page, *run_concurrently(spark, classify_table, dependent_tasks), linktarget
    )


def kept(classified: DataFrame) -> DataFrame:
    return classified.where(col("outcome") == KEPT).drop("outcome", "n_copies")


def get_rejected_rows(df: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the rejected rows of ``df`` with their ``outcome``, one row per occurrence."""
    required_cols = next(
        cols for cols in REQUIRED.values() if set(cols) <= set(df.columns)
    )
    is_rejected = col("outcome") != KEPT
    has_variants = isnull("n_copies")
    flagged, metrics = materialize_with_metrics(
        classified.where(is_rejected | has_variants | (col("n_copies") > 0)),
        most=F.max("n_copies"),
        n_varied=count_if(has_variants),
    )
    duplicates = flagged.where("n_copies > 0").drop("outcome")
    if metrics["n_varied"]:
        canonical = materialize(flagged.where(has_variants).select(*df.columns))
        variants = salted_join(
            df, Lookup(canonical.select(*required_cols), required_cols, "left_semi")
        )
        signed_counts = variants.withColumn("n", lit(1)).unionByName(
            canonical.withColumn("n", lit(-1))
        )
        duplicate_counts = signed_counts.groupBy(*df.columns).agg(
            F.sum("n").alias("n_copies")
        )
        duplicates = duplicates.unionByName(duplicate_counts.where("n_copies > 0"))
        duplicates, metrics = materialize_with_metrics(
            duplicates, most=F.max("n_copies")
        )
    incomplete = df.where(greatest(*map(isnull, required_cols)))
    return (
        incomplete.withColumn("outcome", lit("incomplete"))
        .unionByName(
            replicate_rows(duplicates, metrics["most"]).withColumn(
                "outcome", lit("repeat")
            )
        )
        .unionByName(flagged.where(is_rejected).drop("n_copies"))
    )


def _judge(
    table_name: str, df: DataFrame, reference_tables: list[DataFrame]
) -> DataFrame:
    """Deduplicate a table's complete rows and assign each an ``outcome``.

    Each of ``reference_tables`` holds the valid values for the same-named foreign key columns.
    """
    required_cols = REQUIRED[table_name]
    details = struct(*df.drop(*required_cols).columns)
    n_copies = when(F.min(details) == F.max(details), count("*") - 1).alias("n_copies")
    complete = df.dropna(subset=required_cols)
    deduplicated = complete.groupBy(*required_cols).agg(
        F.min(details).alias("details"), n_copies
    )
    # Counting rows during materialization avoids a separate count before the join.
    rows, _ = materialize_with_metrics(
        deduplicated.select(*required_cols, "details.*", "n_copies")
    )

    lookups = []
    has_conflict = lit(False)
    is_dangling = lit(False)
    for key in _UNIQUE_KEYS[table_name]:
        marker_col = f"n_{key[0]}"
        duplicate_keys = (
            rows.groupBy(*key)
            .agg(count("*").alias(marker_col))
            .where(col(marker_col) > 1)
        )
        # Materialize for accurate size statistics: a small lookup is broadcast, avoiding a shuffle.
        lookups.append(Lookup(materialize(duplicate_keys), key, "left"))
        has_conflict |= isnotnull(marker_col)
    for valid_keys in reference_tables:
        marker_col = f"has_{valid_keys.columns[0]}"
        lookups.append(
            Lookup(
                valid_keys.withColumn(marker_col, lit(True)), valid_keys.columns, "left"
            )
        )
        is_dangling |= isnull(marker_col)
    outcome = (
        when(has_conflict, "conflict").when(is_dangling, "dangling").otherwise(KEPT)
    )
    joined = salted_join(rows, *lookups)
    return materialize(joined.select(*df.columns, outcome.alias("outcome"), "n_copies"))
