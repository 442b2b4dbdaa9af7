"""Low-cost profiling of the raw link table using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from linkweave.operators.skew import deduplicate_within_batches
from linkweave.sources.scratch import count_rows, materialize_with_metrics

LINKS_PER_TASK = 500_000

# 2^13 registers give a standard error of 1.2%. Small counts are kept exactly in a few bytes.
_SKETCH_BITS = 13
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_sources(pagelinks: DataFrame) -> DataFrame:
    """Return ``(pl_target_id, n_sources)``, a HyperLogLog estimate of linking pages per target."""
    estimate = hll_sketch_estimate(hll_sketch_agg("pl_from", _SKETCH_BITS))
    links = pagelinks.select("pl_from", "pl_target_id").dropna()
    return links.groupBy("pl_target_id").agg(estimate.alias("n_sources"))


def estimate_out_degree_quantiles(
    pagelinks: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return ``(pl_from_namespace, quantile, n_pages, n_links)``, with rank error at most 0.0001.

    Each task holds its distinct links in memory, so the links are first repartitioned based on the
    row count, regardless of input file size.
    """
    n_cores = pagelinks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(count_rows(pagelinks) / LINKS_PER_TASK))
    link_key = "pl_from_namespace", "pl_from", "pl_target_id"
    per_page = (
        deduplicate_within_batches(pagelinks.dropna().select(*link_key))
        .repartition(n_partitions, *link_key)
        .groupBy("pl_from_namespace", "pl_from")
        .agg(count_distinct("pl_target_id").alias("n_links"))
    )
    per_namespace = per_page.groupBy("pl_from_namespace").agg(
        count("*").alias("n_pages"),
        lit(list(quantiles)).alias("quantile"),
        percentile_approx("n_links", list(quantiles), _QUANTILE_ACCURACY).alias(
            "n_links"
        ),
    )
    exploded = per_namespace.select(
        "pl_from_namespace", "n_pages", inline(arrays_zip("quantile", "n_links"))
    )
    return exploded.select("pl_from_namespace", "quantile", "n_pages", "n_links")


def find_heavy_hitter_targets(pagelinks: DataFrame, min_share: float) -> DataFrame:
    """Return exact ``(pl_target_id, n_rows)`` for targets with at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second scan counts only those candidates, so neither pass shuffles a row per target.
    """
    targets = pagelinks.select("pl_target_id").dropna()
    candidates = targets.freqItems(["pl_target_id"], min_share / 2).first()[0]
    target = col("pl_target_id")
    by_candidate = targets.groupBy(
        when(target.isin(candidates), target).alias("pl_target_id")
    )
    counts, metrics = materialize_with_metrics(
        by_candidate.agg(count("*").alias("n_rows")),
        n_links=zeroifnull(F.sum("n_rows")),
    )
    share = try_divide("n_rows", lit(metrics["n_links"]))
    return counts.where(target.isNotNull() & (share >= min_share))
