"""Batched construction and search of a robust-pruned proximity graph over one shard of vectors.

Inner product is not a distance metric, so the graph is built on the vectors' sphere inversions (Zhou et al., 2019).
Inversion preserves the geometry of vectors with equal norms, and moves high-norm vectors, which dominate most search
results, close to all others.

Edges are stored as a matrix of adjacency lists, with one row per node plus a sentinel row. The sentinel id equals the
number of nodes, means "no node" and is used to pad every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripmesh.llm import arrays

BATCH_SIZE = 256

# Nodes expanded per search step. Expanding several at once amortizes the cost of maintaining the beam.
_STRIDE = 8
# Queries per chunk, sized so that the points they reach in one step fit in the CPU cache.
_CACHED_QUERIES = 16

# During graph traversal, vector norms are clipped to within this factor of the median.
_LENGTH_RANGE = 1e6


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Each node keeps up to ``degree`` edges found by a beam search of width ``build_width``.

    An edge is pruned if a selected neighbour is closer to its target than the node is, by a factor of ``relaxation``.
    """

    degree: int = 48
    build_width: int = 96
    relaxation: float = 1.2
    seed: int = 42


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, int]:
    """Build a graph over distinct vectors and return its edges and the search entry node."""
    n_nodes = len(vectors)
    points = invert_points(vectors)
    entry = int(points[:n_nodes, -1].argmax())
    # Extra slots let a node accumulate several reverse edges before it has to be pruned again.
    edges = np.full(
        (n_nodes + 1, settings.degree + settings.degree // 3), n_nodes, dtype=np.int32
    )
    pending = np.random.default_rng(settings.seed).permutation(
        np.delete(np.arange(n_nodes), entry)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(BATCH_SIZE, (n_nodes - len(pending)) // 4 + 1)]
        )
        _, visited = beam_search(
            points,
            edges,
            entry,
            _to_distance_queries(points[batch]),
            settings.build_width,
        )
        edges[batch, : settings.degree] = robust_prune(points, batch, visited, settings)
        _add_reverse_edges(points, edges, batch, settings)
    pruned = robust_prune(points, np.arange(n_nodes + 1), edges, settings)
    # Pruning can disconnect outliers. An extra edge from each node to the next keeps every node reachable.
    ring = np.append(np.roll(np.arange(n_nodes), -1), n_nodes).astype(np.int32)
    ring[(pruned == ring[:, None]).any(axis=1)] = n_nodes
    return np.column_stack([pruned, ring]), entry


def prepare_search_points(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by the median norm, clip extreme norms, append the sentinel row and cast to float32."""
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    relative_norms = np.clip(norms / np.median(norms), 1 / _LENGTH_RANGE, _LENGTH_RANGE)
    return np.pad(vectors / norms * relative_norms, [(0, 1), (0, 0)]).astype(np.float32)


def invert_points(vectors: np.ndarray) -> np.ndarray:
    """Invert the points from ``prepare_search_points`` and append ``-norm**2 / 2`` to each inverted point."""
    points = prepare_search_points(vectors)
    points[:-1] /= np.square(points[:-1]).sum(axis=1, keepdims=True)
    return np.column_stack([points, -np.square(points).sum(axis=1) / 2])


def prepare_queries(vectors: np.ndarray) -> np.ndarray:
    """Cast query vectors to float32, rescaling each first so that any magnitude fits."""
    return (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)


def beam_search(
    points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``width`` nodes found by inner product (unordered) and the nodes it expanded."""
    sentinel = len(points) - 1
    rows = np.arange(len(queries))[:, None]
    stride = min(_STRIDE, width)
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    seen[:, [entry, sentinel]] = True
    beam = np.full((len(queries), width), sentinel, dtype=np.int32)
    scores = np.full(beam.shape, -np.inf, dtype=np.float32)
    beam[:, 0], scores[:, 0] = entry, queries @ points[entry]
    unexpanded, visited = scores.copy(), []
    while True:
        best = np.argpartition(unexpanded, -stride, axis=1)[:, -stride:]
        current = np.where(
            np.isfinite(unexpanded[rows, best]), beam[rows, best], sentinel
        )
        if (current == sentinel).all():
            return beam, _compact_rows(np.hstack(visited), sentinel)
        visited.append(current)
        unexpanded[rows, best] = -np.inf
        neighbours = _compact_rows(
            np.hstack([_visit_unseen(edges[nodes], seen) for nodes in current.T]),
            sentinel,
        )
        neighbour_scores = np.where(
            neighbours == sentinel,
            -np.inf,
            _inner_products(points, neighbours, queries),
        )
        top_indices = np.argpartition(
            np.hstack([scores, neighbour_scores]), -width, axis=1
        )[:, -width:]
        top_indices += rows * (width + neighbours.shape[1])
        beam, scores, unexpanded = (
            np.hstack(pair).take(top_indices)
            for pair in (
                (beam, neighbours),
                (scores, neighbour_scores),
                (unexpanded, neighbour_scores),
            )
        )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's edges by repeatedly taking the nearest candidate and pruning the candidates it occludes."""
    sentinel = len(points) - 1
    selected = np.full((len(nodes), settings.degree), sentinel, dtype=np.int32)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch_candidates = candidates[start : start + BATCH_SIZE]
        rows = np.arange(len(batch_candidates))
        candidate_points = points.take(batch_candidates, axis=0)
        distance = _half_squared_distances(
            points[nodes[start : start + BATCH_SIZE], None], candidate_points
        )[:, 0]
        distance[batch_candidates == sentinel] = np.inf
        pairwise = _half_squared_distances(candidate_points, candidate_points)
        prune_threshold = distance / settings.relaxation**2
        for slot in range(settings.degree):
            nearest = distance.argmin(axis=1)
            selected[start + rows, slot] = np.where(
                np.isfinite(distance[rows, nearest]),
                batch_candidates[rows, nearest],
                sentinel,
            )
            np.putmask(distance, pairwise[rows, nearest] < prune_threshold, np.inf)
            distance[rows, nearest] = np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    sentinel = len(points) - 1
    capacity = edges.shape[1]
    source, slot = np.nonzero(edges[batch] != sentinel)
    target = edges[batch[source], slot]
    targets, counts = np.unique(target, return_counts=True)
    incoming = np.full((len(targets), counts.max()), sentinel, dtype=np.int32)
    indices = np.repeat(np.arange(len(targets)), counts), arrays.concat_ranges(
        np.zeros_like(counts), counts
    )
    incoming[indices] = batch[source[np.argsort(target, kind="stable")]]
    merged = np.sort(np.hstack([edges[targets], incoming]), axis=1)
    over_capacity = merged[:, capacity] != sentinel
    edges[targets] = np.where(over_capacity[:, None], sentinel, merged[:, :capacity])
    edges[targets[over_capacity], : settings.degree] = robust_prune(
        points, targets[over_capacity], merged[over_capacity], settings
    )


def _to_distance_queries(points: np.ndarray) -> np.ndarray:
    """Convert inverted points to queries for which a larger inner product means a smaller distance."""
    queries = points.copy()
    queries[..., -1] = 1
    return queries


def _half_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute half the pairwise squared distances between corresponding batches of inverted points."""
    products = _to_distance_queries(left) @ right.transpose(0, 2, 1)
    return np.subtract(-left[:, :, -1:], products, out=products)


def _visit_unseen(nodes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Mark each query's row of nodes as seen, and return it with already seen nodes replaced by the sentinel."""
    flat_indices = nodes + np.arange(0, seen.size, seen.shape[1])[:, None]
    flat_seen = seen.reshape(-1)
    already_seen = flat_seen.take(flat_indices)
    flat_seen[flat_indices] = True
    return np.maximum(nodes, already_seen * np.int32(seen.shape[1] - 1))


def _compact_rows(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort each row of nodes in ascending order and drop the columns that contain only padding."""
    sorted_nodes = np.sort(nodes, axis=1)
    return sorted_nodes[:, : np.searchsorted(sorted_nodes.min(axis=0), sentinel)]


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the inner products of each query with the points in its row of ``nodes``."""
    chunks = (
        slice(start, start + _CACHED_QUERIES)
        for start in range(0, len(queries), _CACHED_QUERIES)
    )
    return np.vstack(
        [
            (points.take(nodes[chunk], axis=0) @ queries[chunk, :, None])[:, :, 0]
            for chunk in chunks
        ]
    )
