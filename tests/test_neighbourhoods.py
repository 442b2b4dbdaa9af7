"""Operators that prune hubs return exactly the same results as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from linkweave.operators import neighbourhoods
from tests import brute_force
from tests.support import create_edge_df, collect_sorted_rows


def hub_skewed_pairs(seed: int) -> list[tuple[int, int]]:
    """Generate pairs linking most pages to the same three hubs and some to three smaller hubs."""
    rng = random.Random(seed)
    pages = range(10, 130)
    hub_probabilities = {1: 0.95, 2: 0.95, 200: 0.9, 4: 0.3, 5: 0.2, 201: 0.1}
    hub_edges = [
        (page, hub)
        for page in pages
        for hub in hub_probabilities
        if rng.random() < hub_probabilities[hub]
    ]
    non_hub_edges = [rng.sample(pages, 2) for _ in range(90)]
    return brute_force.to_undirected_pairs(
        [*hub_edges, *non_hub_edges, *brute_force.clique_edges([1, 2, 4, 200])]
    )


def random_hub_edges(
    n_pages: int, hubs_per_page: int, n_hubs: int
) -> list[tuple[int, int]]:
    """Generate edges from each page to randomly chosen hubs, simulating template links."""
    rng = random.Random(7)
    hubs = range(n_pages, n_pages + n_hubs)
    return [
        (page, hub)
        for page in range(n_pages)
        for hub in rng.sample(hubs, hubs_per_page)
    ]


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each candidate join."""
    blocked_join = neighbourhoods.blocked_join
    counts = []

    def join_and_count(*args):
        joined_df = blocked_join(*args)
        counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(neighbourhoods, "blocked_join", join_and_count)
    return counts


def test_link_suggestions_avoid_all_pairs_join_on_hubs(spark, joined_rows):
    """Joining on a single shared neighbour would produce 38 million rows here."""
    pairs = create_edge_df(spark, random_hub_edges(16_000, 4, 40))
    neighbourhoods.suggest_links(pairs, pairs, min_shared=3, k=5)
    assert 0 < sum(joined_rows) < 1_500_000


def test_similar_sets_avoid_all_pairs_join_on_template_links(spark, joined_rows):
    """Joining on a single shared element would produce 16 million rows here."""
    neighbourhoods.find_similar_sets(
        create_edge_df(spark, random_hub_edges(16_000, 8, 200)), 0.7, min_size=5
    )
    assert 0 < sum(joined_rows) < 1_000_000


@pytest.mark.parametrize(
    ("pairs", "min_shared", "k"),
    [
        (hub_skewed_pairs(1), 3, 5),
        (hub_skewed_pairs(2), 1, 2),
        (random_hub_edges(700, 4, 24), 3, 5),
    ],
)
def test_link_suggestions_on_hub_skewed_graph(spark, as_if_large, pairs, min_shared, k):
    adjacency = brute_force.partners(pairs)
    # Two pages already link to most non-hub pages, so their suggestions come late in id order.
    existing_links = {
        (page, other) for page in (15, 120) for other in range(10, 110) if other != page
    }
    existing_links |= {(page, other) for page in adjacency for other in adjacency[page]}
    expected = []
    for page in sorted(adjacency):
        candidates = (
            other
            for other in adjacency
            if other != page and (page, other) not in existing_links
        )
        ranked = sorted(
            (-len(adjacency[page] & adjacency[other]), other) for other in candidates
        )
        expected += [
            (page, rank, other, -negated_count)
            for rank, (negated_count, other) in enumerate(ranked[:k], start=1)
            if -negated_count >= min_shared
        ]
    graph = create_edge_df(spark, pairs), create_edge_df(spark, existing_links)
    assert (
        collect_sorted_rows(neighbourhoods.suggest_links(*graph, min_shared, k))
        == expected
    )


def test_triangle_counts_on_hub_skewed_graph(spark, as_if_large):
    pairs = hub_skewed_pairs(seed=3)
    adjacency = brute_force.partners(pairs)
    expected = [
        (
            page,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for page, neighbours in sorted(adjacency.items())
    ]
    assert (
        collect_sorted_rows(
            neighbourhoods.count_triangles(create_edge_df(spark, pairs)).drop(
                "clustering"
            )
        )
        == expected
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.7, 5), (0.4, 1), (1.0, 2)])
def test_similar_sets_match_brute_force(spark, as_if_large, threshold, min_size):
    rng = random.Random(5)
    templates = [
        rng.sample(range(90), size) for size in (1, 2, 5, 6, 7, 10, 17, 30, 40, 70)
    ]
    sets = {}
    for page in range(-40, 160):
        sampled_targets = {
            target for target in rng.choice(templates) if rng.random() < 0.9
        }
        sets[page] = sampled_targets | set(rng.sample(range(6), rng.randrange(3)))
    eligible_pages = [page for page in sets if len(sets[page]) >= min_size]
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_pages, 2)
    )
    expected = [row for row in similarities if row[2] >= threshold]
    edges = create_edge_df(
        spark, [(page, target) for page in sets for target in sets[page]]
    )
    assert any(row[2] == threshold for row in expected)
    assert (
        collect_sorted_rows(
            neighbourhoods.find_similar_sets(edges, threshold, min_size)
        )
        == expected
    )


def test_similar_sets_match_brute_force_with_composite_keys(spark):
    edges = random_hub_edges(1500, 5, 40)
    sets = brute_force.build_adjacency(edges)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(range(1500), 2))
    expected = [(a, b, n / (10 - n)) for a, b, n in overlaps if n >= 4]
    assert (
        collect_sorted_rows(
            neighbourhoods.find_similar_sets(create_edge_df(spark, edges), 0.65, 5)
        )
        == expected
    )
