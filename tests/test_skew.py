"""Skew handling spreads hot keys and groups across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from linkweave.cli import get_all_jobs
from linkweave.operators import skew
from linkweave.sources.scratch import materialize
from tests.messy_wiki import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    get_job_queries,
    create_materialized_df,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def wiki_with_a_hot_link(tmp_path_factory):
    """Write a wiki in which a third of all link rows are duplicates of one link from a redirect."""
    tables = generate_messy_tables(seed=5)
    redirect_ids = {row[0] for row in tables["wiki_redirect"]}
    links = tables["wiki_pagelinks"]
    links += [
        next(row for row in links if row[0] in redirect_ids and None not in row)
    ] * 300
    return write_inputs(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "resolved_edges",
        "article_degrees",
        "mutual_links_incremental",
    ],
)
def test_salted_jobs_match_reference_sql(
    spark, as_if_large, wiki_with_a_hot_link, name
):
    result_df = get_all_jobs()[name](spark, wiki_with_a_hot_link)
    assert_matches_sql(result_df, wiki_with_a_hot_link, get_job_queries()[name])


def test_salted_join_spreads_duplicates_and_null_keys_across_partitions(
    spark, as_if_large
):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END").alias(
        "key"
    )
    input_df = materialize(spark.range(0, 30_000, numPartitions=1).select(join_key))
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = skew.salted_join(input_df, skew.Lookup(lookup_df, ["key"], "left"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        input_df.withColumn("found", -col("key"))
    )
    partition_sizes = dict(
        collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert max(partition_sizes.values()) < 10_000


def test_batch_deduplication_preserves_all_distinct_rows(spark):
    input_df = spark.range(30_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "1 AS one"
    )
    deduplicated_rows = collect_sorted_rows(skew.deduplicate_within_batches(input_df))
    assert (
        set(deduplicated_rows) == {(None, 1), (1, 1), (2, 1)}
        and len(deduplicated_rows) < 30
    )


def test_running_aggregates_accumulate_across_hot_group_partitions(spark, as_if_large):
    rng = random.Random(6)
    group_sizes = {None: 40, "cold": 1, "hot": 300}
    values = {
        group: [rng.randrange(1000) for _ in range(n)]
        for group, n in group_sizes.items()
    }
    rows = [(group, *row) for group in group_sizes for row in enumerate(values[group])]
    input_df = create_materialized_df(
        spark, rng.sample(rows, len(rows)), "team string, turn int, value long"
    )
    aggregates = {"number": skew.running_row_count(), "low": (F.min, col("value"))}
    assert collect_sorted_rows(
        skew.add_running_aggregates(input_df, ["team"], ["turn"], **aggregates).drop(
            "value"
        )
    ) == [
        (group, turn, turn + 1, running_min)
        for group in group_sizes
        for turn, running_min in enumerate(accumulate(values[group], min))
    ]
