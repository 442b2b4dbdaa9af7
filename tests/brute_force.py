"""Brute-force reference implementations of the distributed graph algorithms, and test graphs."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np

Edge = tuple[int, int]
Adjacency = dict[int, set[int]]


def path(vertices: Iterable[int]) -> list[Edge]:
    return list(pairwise(vertices))


def cycle_edges(vertices: Iterable[int]) -> list[Edge]:
    first, *rest = vertices
    return path([first, *rest, first])


def clique_edges(vertices: Iterable[int]) -> list[Edge]:
    return list(combinations(vertices, 2))


def random_edges(seed: int, n_vertices: int, n_edges: int) -> list[Edge]:
    """Generate distinct directed edges without self-loops, with ids spanning the 64-bit range."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**40), 2**40), n_vertices - 2)]
    return sorted({tuple(rng.sample(ids, 2)) for _ in range(n_edges)})


def to_undirected_pairs(edges: Iterable[Edge]) -> list[Edge]:
    return sorted({(min(edge), max(edge)) for edge in edges})


def build_adjacency(edges: Iterable[Edge]) -> Adjacency:
    adjacency = defaultdict(set)
    for source, destination in edges:
        adjacency[source].add(destination)
    return dict(adjacency)


def partners(edges: Iterable[Edge]) -> Adjacency:
    return build_adjacency(
        directed for edge in edges for directed in (edge, edge[::-1])
    )


def shortest_distances(adjacency: Adjacency, source: int) -> dict[int, int]:
    """Return the distance to every reachable vertex, in breadth-first order."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def components(edges: Iterable[Edge]) -> dict[int, int]:
    adjacency, labels = partners(edges), {}
    for vertex in sorted(adjacency):
        if vertex not in labels:
            labels |= dict.fromkeys(shortest_distances(adjacency, vertex), vertex)
    return labels


def strong_components(edges: list[Edge], vertices: Iterable[int]) -> dict[int, int]:
    adjacency = build_adjacency(edges)
    reachable = {vertex: shortest_distances(adjacency, vertex) for vertex in vertices}
    return {v: min(u for u in reachable[v] if v in reachable[u]) for v in reachable}


def bow_tie_regions(edges: list[Edge], vertices: Iterable[int]) -> dict[int, str]:
    labels = strong_components(edges, vertices)
    sizes = Counter(labels.values())
    core = min(sizes, key=lambda label: (-sizes[label], label))
    regions = dict.fromkeys(labels, "disconnected")
    regions |= dict.fromkeys(shortest_distances(partners(edges), core), "attached")
    regions |= dict.fromkeys(shortest_distances(build_adjacency(edges), core), "out")
    regions |= dict.fromkeys(
        shortest_distances(build_adjacency(edge[::-1] for edge in edges), core), "in"
    )
    return regions | {
        vertex: "core" for vertex, label in labels.items() if label == core
    }


def core_numbers(pairs: list[Edge]) -> dict[int, int]:
    remaining, cores, k = partners(pairs), {}, 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(remaining[v]))
        k = cores[vertex] = max(k, len(remaining[vertex]))
        for neighbour in remaining.pop(vertex):
            remaining[neighbour].remove(vertex)
    return cores


def bridges(pairs: list[Edge]) -> list[tuple[int, int, int]]:
    bridge_edges = []
    for a, b in sorted(pairs):
        adjacency = partners(pair for pair in pairs if pair != (a, b))
        reachable = shortest_distances(adjacency, a)
        if b not in reachable:
            bridge_edges.append(
                (a, b, min(len(reachable), len(shortest_distances(adjacency, b))))
            )
    return bridge_edges


def betweenness(pairs: list[Edge]) -> dict[int, float]:
    adjacency = partners(pairs)
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        depth = shortest_distances(adjacency, source)
        predecessors = {
            v: [u for u in adjacency[v] if depth[u] < depth[v]] for v in depth
        }
        n_paths, dependency = {}, Counter()
        for vertex in depth:
            n_paths[vertex] = sum(n_paths[pred] for pred in predecessors[vertex]) or 1
        for vertex in list(depth)[:0:-1]:
            scores[vertex] += dependency[vertex] / 2
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    n_paths[pred] / n_paths[vertex] * (1 + dependency[vertex])
                )
    return scores


def modularity(pairs: list[Edge], community: dict[int, int]) -> float:
    volumes = Counter(community[vertex] for pair in pairs for vertex in pair)
    n_internal_edges = sum(community[a] == community[b] for a, b in pairs)
    expected = sum((volume / (2 * len(pairs))) ** 2 for volume in volumes.values())
    return n_internal_edges / len(pairs) - expected


def adjacency_matrix(edges: list[Edge], vertices: list[int]) -> np.ndarray:
    index = {vertex: position for position, vertex in enumerate(vertices)}
    matrix = np.zeros((len(vertices), len(vertices)))
    for source, destination in edges:
        matrix[index[source], index[destination]] = 1
    return matrix


def pagerank(
    edges: list[Edge], vertices: list[int], sources: Iterable[int]
) -> np.ndarray:
    """Return exact PageRank scores, personalized to ``sources``, in the order of ``vertices``."""
    teleport = np.isin(vertices, list(sources)).astype(float)
    teleport /= teleport.sum()
    transitions = adjacency_matrix(edges, vertices)
    transitions[transitions.sum(axis=1) == 0] = teleport
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transitions.T, 0.15 * teleport
    )


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    differences = np.subtract.outer(list(positives), list(negatives))
    return float((np.sign(differences).mean() + 1) / 2)
