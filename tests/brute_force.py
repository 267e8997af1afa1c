"""Brute-force reference graph algorithms, operating on lists of ``(src, dst, weight)`` edges."""

import itertools
import math

import numpy as np


def shortest_walks(edges, sources, targets, max_hops):
    """Return all non-empty walks with the fewest hops. Each edge is a ``(src, dst, ...)`` tuple."""
    walks = [[edge] for edge in edges if edge[0] in sources]
    for _ in range(max_hops):
        complete_walks = [walk for walk in walks if walk[-1][1] in targets]
        if complete_walks:
            return complete_walks
        walks = [
            [*walk, edge] for walk in walks for edge in edges if edge[0] == walk[-1][1]
        ]
    return []


def least_costs(edges, source, max_hops):
    costs = {source: 0.0}
    for _ in range(max_hops):
        previous_costs = dict(costs)
        for src, dst, weight in edges:
            if src in previous_costs:
                costs[dst] = min(costs.get(dst, math.inf), previous_costs[src] + weight)
    return costs


def visit_shares(edges, source, reset_probability=0.15):
    ids, weights = _adjacency_matrix(edges)
    personalization = np.array([float(vertex == source) for vertex in ids])
    transitions = np.array(
        [row / row.sum() if row.any() else personalization for row in weights]
    )
    ranks = np.linalg.solve(
        np.eye(len(ids)) - (1 - reset_probability) * transitions.T,
        reset_probability * personalization,
    )
    return dict(zip(ids, ranks))


def modularity(edges, community_by_vertex):
    ids, weights = _normalized_undirected_matrix(edges)
    same_community = np.equal.outer(
        *[[community_by_vertex[vertex] for vertex in ids]] * 2
    )
    return float(
        ((weights - np.outer(weights.sum(0), weights.sum(0))) * same_community).sum()
    )


def greedy_modularity(edges):
    """Return the modularity reached by repeatedly merging the community pair with the best gain."""
    _, weights = _normalized_undirected_matrix(edges)
    while True:
        modularity_matrix = weights - np.outer(weights.sum(0), weights.sum(0))
        gains = np.triu(modularity_matrix, 1)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return float(modularity_matrix.trace())
        for view in (weights, weights.T):
            view[target] += view[source]
            view[source] = 0


def _adjacency_matrix(edges):
    ids = sorted(set(itertools.chain.from_iterable(edge[:2] for edge in edges)))
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[ids.index(src), ids.index(dst)] += weight
    return ids, weights


def _normalized_undirected_matrix(edges):
    ids, weights = _adjacency_matrix(edges)
    return ids, (weights + weights.T) / (2 * weights.sum())
