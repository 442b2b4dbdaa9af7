"""Detect dense clusters of embeddings whose members can be linked without pairwise comparison.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
A member's link count within its cluster therefore follows from the cluster size, however large.

Centroids are fitted on a sample of about ``SAMPLE_SIZE`` vectors, enough to detect any cluster
holding 1% of the table. Every vector is then compared with the centroids. Sampling only affects
which comparisons are skipped: unassigned vectors go through the regular similarity search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from linkweave.sources.scratch import ScratchSpace, count_rows

SAMPLE_SIZE = 2048

_MIN_SAMPLED_MEMBERS = 4
# Prevents rounding errors from clustering two vectors that are just below the similarity threshold.
_MARGIN = 1e-9


def normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalise non-zero, finite vectors of equal dimension into rows of a float64 matrix."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_dense_clusters(
    vectors: DataFrame, min_cosine: float, min_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``crowd``, a per-scope cluster id or null, to materialised ``(id, scope, embedding)`` rows.

    Clusters with an estimated size below ``min_size`` are skipped as not worth the overhead.
    """
    scope_key = xxhash64("scope").alias("scope")
    stride = max(math.ceil(count_rows(vectors) / SAMPLE_SIZE), 1)
    sample = vectors.where(pmod(xxhash64("id"), stride) == 0).limit(2 * SAMPLE_SIZE)
    sample = sample.select("id", scope_key, "embedding").toArrow().sort_by("id")
    centroids = _find_centroids_by_scope(
        sample, min_cosine, max(min_size / stride, _MIN_SAMPLED_MEMBERS)
    )
    if not centroids:
        return vectors.withColumn("crowd", lit(None).cast("long"))
    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + _MARGIN

    def find_nearest_centroid(scope_keys: pa.Array, embeddings: pa.Array) -> pa.Array:
        scopes = scope_keys.to_numpy()
        cluster_ids = np.full(len(embeddings), -1)
        for scope in centroids.keys() & scopes.tolist():
            in_scope = scopes == scope
            cosines = (
                normalize_embeddings(embeddings.filter(in_scope)) @ centroids[scope].T
            )
            cluster_ids[in_scope] = np.where(
                cosines.max(axis=1) >= min_centroid_cosine, cosines.argmax(axis=1), -1
            )
        return pa.array(cluster_ids, mask=cluster_ids < 0)

    cluster_id = arrow_udf(find_nearest_centroid, "long")(scope_key, "embedding")
    return scratch.save(vectors.withColumn("crowd", cluster_id))


def count_dense_cluster_links(clustered: DataFrame) -> DataFrame:
    """Return ``(id, n_links, root)`` for each member of a dense cluster.

    ``n_links`` sums ``n_copies`` over the other members, and ``root`` is the cluster's minimum id.
    """
    members = clustered.where(col("crowd").isNotNull())
    cluster_stats = members.groupBy("scope", "crowd").agg(
        F.sum("n_copies").alias("n_members"), F.min("id").alias("root")
    )
    # Safe to broadcast: one row per centroid, so fewer rows than the sample.
    return members.join(broadcast(cluster_stats), ["scope", "crowd"]).select(
        "id", (col("n_members") - col("n_copies")).alias("n_links"), "root"
    )


def _find_centroids_by_scope(
    sample: pa.Table, min_cosine: float, min_members: float
) -> dict[int, np.ndarray]:
    scopes = sample["scope"].to_numpy()
    embeddings = sample["embedding"].combine_chunks()
    centroids = {}
    for scope in set(scopes.tolist()):
        unit_vectors = normalize_embeddings(embeddings.filter(scopes == scope))
        if scope_centroids := list(
            _find_centroids(unit_vectors, min_cosine, min_members)
        ):
            centroids[scope] = np.array(scope_centroids)
    return centroids


def _find_centroids(
    unit_vectors: np.ndarray, min_cosine: float, min_members: float
) -> Iterator[np.ndarray]:
    """Yield the normalised centroids of disjoint neighbourhoods, starting with the densest."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    is_unassigned = np.ones(len(unit_vectors), bool)
    for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        members = adjacency[seed] & is_unassigned
        if members.sum() >= min_members:
            total = unit_vectors[members].sum(axis=0)
            yield total / np.linalg.norm(total)
            is_unassigned &= ~members
