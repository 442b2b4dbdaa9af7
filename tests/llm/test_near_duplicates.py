"""Test document and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linkweave.llm import (
    bag_minhash,
    embedding_duplicates,
    jobs,
    jobs_sql,
    near_duplicates,
)
from linkweave.llm.arrays import mix64
from tests import brute_force
from tests.llm.support import (
    collect_column,
    documents,
    random_words,
    create_df_with_ids,
    fetch_sql_rows,
)
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_clusters(texts):
    bags = {}
    for doc_id, text in enumerate(texts):
        if words := (text or "").lower().split():
            starts = range(max(len(words) - 4, 1))
            bags[doc_id] = Counter(tuple(words[i : i + 5]) for i in starts)
    sets = {n: {(x, k) for x in bag for k in range(bag[x])} for n, bag in bags.items()}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b) for a, b, n in overlaps if n / (len(sets[a]) + len(sets[b]) - n) >= 0.8
    ]
    clusters = brute_force.components(edges)
    return [clusters.get(doc_id, doc_id) for doc_id in range(len(texts))]


def edited(words, n_edits, rng):
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [([1] * 9 + [0], [0] + [1] * 9), ([3], [7]), ([1, 5, 1000, 0], [2, 5, 700, 300])],
)
def test_signature_agreement_estimates_weighted_jaccard(first, second):
    weights = np.array([first, second] * 200)
    bag_idx, element_idx = np.nonzero(weights)
    elements = mix64((bag_idx // 2 * 100 + element_idx).astype(np.uint64))
    bags = bag_minhash.Bags(400, bag_idx, elements, weights[bag_idx, element_idx])
    signatures = bag_minhash.compute_signatures(bags, 64)
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(jaccard, abs=0.015)
    assert agreement.std() == pytest.approx(
        math.sqrt(jaccard * (1 - jaccard) / 64), rel=0.2
    )


def test_groups_dense_clusters_chains_and_edge_case_texts(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 12)
    rng = random.Random(4)
    chain = [random_words(2, 120)]
    for _ in range(12):
        chain.append(edited(chain[-1], 2, rng))
    cluster = [edited(random_words(1, 120), rng.randrange(6), rng) for _ in range(90)]
    variants = [edited(words, 1, rng) for words in cluster[:20]]
    at_threshold = [
        random_words(3, 44),
        random_words(3, 54),
        random_words(4, 44),
        random_words(4, 55),
    ]
    repetitive = [random_words(5, 6) * n_repeats for n_repeats in (10, 11, 30)]
    long_docs = [random_words(6, 50_000), edited(random_words(6, 50_000), 50, rng)]
    texts = [
        " ".join(words)
        for words in [*cluster, *variants, *chain, *at_threshold, *repetitive]
    ]
    texts += [
        *map(" ".join, long_docs),
        None,
        None,
        "",
        " ",
        "Two words",
        "two\nWORDS",
        "two words too",
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts, "class_id", "kept", "size", "bucket")
    grouped_df = near_duplicates.group_near_duplicates(docs_df)
    assert sorted(grouped_df.columns) == sorted(docs_df.columns)
    assert collect_column(grouped_df, "class_id") == reference_clusters(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "same"),
        (None, "same"),
        (None, "other"),
        (3, "same"),
        (3, "same"),
        (7, "same"),
    ]
    grouped_df = near_duplicates.group_near_duplicates(create_df_with_ids(spark, rows))
    expected = [(None, True)] * 3 + [(3, True), (3, True), (3, False)]
    assert [row[2:] for row in collect_sorted_rows(grouped_df)] == expected
    deduplicated_df = near_duplicates.deduplicate_by_id(
        grouped_df.where("kept")
    ).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "other"),
        (None, "same"),
        (3, "same"),
    ]


def test_sample_corpus_clusters_match_reference(spark, corpus, corpus_texts):
    actual = collect_column(jobs.near_duplicate_documents(spark, corpus), "class_id")
    assert actual == [
        list(corpus_texts)[n] for n in reference_clusters(list(corpus_texts.values()))
    ]


def vectors_near_threshold():
    """Return pairs with cosine similarity near 0.93, a dense cluster, duplicates and invalid vectors."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, 24))
    cluster = centres[0] + 0.15 * rng.standard_normal((150, 24))
    points = np.vstack(
        [centres, centres + 0.39 * rng.standard_normal(centres.shape), cluster]
    )
    rows = [
        (point, n % 300 % 2 if n < 600 else 0)
        for n, point in enumerate(points.tolist())
    ]
    rows += [rows[0]] * 30 + [(rows[0][0], None), (rows[0][0], None), (rows[0][0], 5)]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ]
    return [
        (3 * n - 9, *row)
        for n, row in enumerate([*rows, *((vector, 0) for vector in edge_cases * 2)])
    ]


def test_links_are_counted_once_across_passes_and_windows(spark, as_if_large):
    vectors_df = spark.createDataFrame(vectors_near_threshold(), VECTOR_SCHEMA)
    expected = fetch_sql_rows(
        jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, embeddings=vectors_df.toArrow()
    )
    conflicting_df = vectors_df.withColumns(
        {name: lit(name) for name in ("n_links", "id", "scope")}
    )
    result_df = embedding_duplicates.group_embeddings(
        conflicting_df, 0.93, "label", window=16, recall=0.9999
    )
    assert (
        collect_sorted_rows(
            result_df.select("vec_id", "n_links", "component_id", "kept")
        )
        == expected
    )


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(24)
    noise_scales = np.repeat([0.03, 0.37, 5.0], [1900, 20, 80])[:, None]
    points = (
        centre + noise_scales * rng.standard_normal((len(noise_scales), 24))
    ).astype(np.float32)
    points = np.vstack([points, points[:5]]).astype(np.float64)
    vectors_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(points.tolist())], VECTOR_SCHEMA
    )
    original_visits = embedding_duplicates._visits
    replication_factors = []

    def record_visits(placed_df, passes):
        replication_factors.append(
            original_visits(placed_df, passes).count() / len(passes) / len(points)
        )
        return original_visits(placed_df, passes)

    monkeypatch.setattr(embedding_duplicates, "_visits", record_visits)
    result_df = embedding_duplicates.group_embeddings(
        vectors_df, window=64, recall=0.99999
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    labels = np.arange(len(points))
    while (
        (next_labels := np.where(adjacency, labels, len(points)).min(axis=1)) < labels
    ).any():
        labels = next_labels
    expected = list(zip(range(len(points)), adjacency.sum(axis=1) - 1, labels))
    assert (
        collect_sorted_rows(result_df.select("vec_id", "n_links", "component_id"))
        == expected
    )
    # The dense cluster spans 30 blocks, so comparing all pairs would replicate each to all the others.
    assert max(replication_factors) < 8


def test_embedding_job_matches_reference_sql(spark, tmp_path):
    vectors_df = spark.createDataFrame(vectors_near_threshold(), VECTOR_SCHEMA)
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = fetch_sql_rows(
        jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, embeddings=vectors_df.toArrow()
    )
    assert (
        collect_sorted_rows(jobs.near_duplicate_embeddings(spark, tmp_path)) == expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (2, [2.0], None)],
            [(None, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)],
        ),
    ],
)
def test_group_embeddings_handles_empty_input_and_null_or_duplicate_ids(
    spark, rows, expected
):
    result_df = embedding_duplicates.group_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result_df.drop("embedding", "label")) == expected
