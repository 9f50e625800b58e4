"""Brute-force reference implementations of the graph algorithms, using explicit edges."""

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(memberships: Iterable[tuple]) -> dict:
    """Build adjacency sets from ``(node, group)`` pairs, connecting nodes that share a group."""
    members_by_group = defaultdict(set)
    adjacency = defaultdict(set)
    for node, group in memberships:
        members_by_group[group].add(node)
    for members in members_by_group.values():
        for node in members:
            adjacency[node] |= members - {node}
    return adjacency


def shortest_distances(graph: dict, source) -> dict:
    """Return each reachable node's distance and smallest predecessor, using breadth-first search."""
    visited, frontier, distance = {source: (0, None)}, {source}, 0
    while frontier:
        distance += 1
        next_frontier = (
            set().union(*(graph[node] for node in frontier)) - visited.keys()
        )
        visited |= {
            node: (distance, min(graph[node] & frontier)) for node in next_frontier
        }
        frontier = next_frontier
    return visited


def connected_components(graph: dict) -> dict:
    components = {}
    for node in sorted(graph):
        if node not in components:
            components |= dict.fromkeys(shortest_distances(graph, node), node)
    return components


def page_rank(graph: dict, iterations: int) -> dict:
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        base_score = (
            0.15
            + 0.85 * sum(score for node, score in scores.items() if not graph[node])
        ) / len(graph)
        scores = {
            node: base_score
            + 0.85
            * sum(scores[neighbor] / len(graph[neighbor]) for neighbor in graph[node])
            for node in graph
        }
    return scores
