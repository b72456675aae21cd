"""Sort the texts of a shard, or a block of queries, into a few groups that use the same words."""

import numpy as np

# Number of most frequent terms used as features; enough to separate languages and broad topics.
GROUPING_TERMS = 384

_MAX_GROUPS = 6
_TEXTS_PER_GROUP = 256
_NUM_CENTROID_CANDIDATES = 256
_NUM_ITERATIONS = 3


def cluster_similar_texts(term_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the texts by cluster, and the cluster labels in that order.

    ``term_matrix`` has one row per text and one column per term. Clustering uses spherical k-means.
    """
    num_clusters = min(len(term_matrix) // _TEXTS_PER_GROUP, _MAX_GROUPS)
    if num_clusters < 2:
        return np.arange(len(term_matrix)), np.zeros(len(term_matrix), np.int64)
    points = _normalize_rows(term_matrix.astype(np.float32))
    centroids = _init_centroids(
        points[:: len(points) // _NUM_CENTROID_CANDIDATES], num_clusters
    )
    for _ in range(_NUM_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        centroids = _normalize_rows(
            (labels == np.arange(num_clusters)[:, None]).astype(np.float32) @ points
        )
    order = np.argsort(labels, kind="stable")
    return order, labels[order]


def _init_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Greedily pick centroids that maximize the points' total similarity to their nearest one."""
    similarity = points @ points.T
    max_similarity = 0
    selected = []
    for _ in range(num_clusters):
        selected.append(np.maximum(similarity, max_similarity).sum(axis=1).argmax())
        max_similarity = np.maximum(similarity[selected[-1]], max_similarity)
    return points[selected]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
