"""Single-machine reference implementations for validating the distributed graph algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

AdjacencyList = dict[int, set[int]]


def build_adjacency_list(
    edges: Iterable[tuple], directed: bool = False
) -> AdjacencyList:
    graph: AdjacencyList = defaultdict(set)
    for src, dst, *_ in edges:
        if src is not None and dst is not None and src != dst:
            graph[src].add(dst)
            graph[dst].update(() if directed else (src,))
    return dict(graph)


def bfs_distances(graph: AdjacencyList, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def connected_components(graph: AdjacencyList, nodes: Iterable[int]) -> list[tuple]:
    rows: dict[int, tuple] = {}
    for node in sorted(set(nodes)):
        if node not in rows:
            members = bfs_distances(graph, node)
            rows.update({member: (member, node, len(members)) for member in members})
    return list(rows.values())


def strongly_connected_components(graph: AdjacencyList) -> list[tuple]:
    transpose = build_adjacency_list(
        ((b, a) for a in graph for b in graph[a]), directed=True
    )
    rows: dict[int, tuple] = {}
    for node in sorted(graph):
        if node not in rows:
            members = (
                bfs_distances(graph, node).keys()
                & bfs_distances(transpose, node).keys()
            )
            rows.update({member: (member, node, len(members)) for member in members})
    return list(rows.values())


def pagerank(graph: AdjacencyList, iterations: int = 20) -> list[tuple]:
    n = len(graph)
    scores = {node: 1 / n for node in graph}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in graph if not graph[node])
        contribs = dict.fromkeys(graph, 0.0)
        for node, targets in graph.items():
            for target in targets:
                contribs[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 / n + 0.85 * (contribs[node] + dangling_mass / n)
            for node in graph
        }
    return list(scores.items())


def bfs_tree(graph: AdjacencyList) -> list[tuple]:
    hops = (
        bfs_distances(graph, min(graph, key=lambda node: (-len(graph[node]), node)))
        if graph
        else {}
    )

    def find_parent(node: int) -> int | None:
        predecessors = [
            nbr for nbr in graph[node] if node in hops and hops[nbr] == hops[node] - 1
        ]
        return min(predecessors, default=None)

    return [(node, hops.get(node), find_parent(node)) for node in graph]


def weighted_shortest_paths(edges: Iterable[tuple]) -> list[tuple]:
    out_edges = defaultdict(list)
    for src, dst, weight in edges:
        if None not in (src, dst, weight) and src != dst and weight > 0:
            out_edges[src].append((dst, weight))
    by_degree = sorted(
        out_edges, key=lambda node: (-len({dst for dst, _ in out_edges[node]}), node)
    )
    shortest = {}
    heap = [(0, 0, node) for node in by_degree[:1]]
    while heap:
        cost, hops, node = heapq.heappop(heap)
        if node not in shortest:
            shortest[node] = (node, cost, hops)
            for dst, weight in out_edges[node]:
                heapq.heappush(heap, (cost + weight, hops + 1, dst))
    return list(shortest.values())


def core_numbers(graph: AdjacencyList) -> list[tuple]:
    remaining, rows, k = set(graph), [], 0
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(graph[node] & remaining) <= k
        }
        rows += [(node, len(graph[node]), k) for node in low_degree_nodes]
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return rows


def label_propagation(graph: AdjacencyList, iterations: int = 10) -> list[tuple]:
    labels = {node: node for node in graph}
    for _ in range(iterations):
        votes = {
            node: Counter(labels[n] for n in graph[node] | {node}) for node in graph
        }
        labels = {
            node: min(v, key=lambda label: (-v[label], label))
            for node, v in votes.items()
        }
    sizes = Counter(labels.values())
    return [(node, label, sizes[label]) for node, label in labels.items()]


def betweenness_centrality(graph: AdjacencyList) -> dict[int, float]:
    """Sum, over all node pairs, the fraction of shortest paths that pass through each node."""
    hops = {node: bfs_distances(graph, node) for node in graph}
    path_counts = {}
    for source, depths in hops.items():
        path_counts[source] = {source: 1}
        for node in list(depths)[1:]:
            predecessors = [
                nbr for nbr in graph[node] if depths[nbr] == depths[node] - 1
            ]
            path_counts[source][node] = sum(
                path_counts[source][nbr] for nbr in predecessors
            )
    unreachable = len(graph) + 1
    distance = np.array(
        [[hops[a].get(b, unreachable) for b in graph] for a in graph], np.int16
    )
    n_paths = np.array(
        [[path_counts[a].get(b, 0) for b in graph] for a in graph], float
    )
    centrality = {}
    for via, node in enumerate(graph):
        a, b = np.nonzero(distance[via, :, None] + distance[via] == distance)
        a, b = (endpoints[(a != via) & (b != via)] for endpoints in (a, b))
        centrality[node] = (
            float(np.sum(n_paths[a, via] * n_paths[via, b] / n_paths[a, b])) / 2
        )
    return centrality


def modularity(
    weights: dict[tuple[int, int], float], community: dict[int, int]
) -> float:
    """Compute modularity. ``weights`` must contain every edge in both directions."""
    total = sum(weights.values())
    volumes: Counter = Counter()
    for (src, _), weight in weights.items():
        volumes[community[src]] += weight
    internal = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal / total - sum((volume / total) ** 2 for volume in volumes.values())


def ancestor_chains(parents: dict[int, int | None]) -> list[tuple]:
    rows = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        parent = parents[path[-1]]
        if parent in path:
            rows.append((node, "cycle", None, None))
        else:
            rows.append(
                (
                    node,
                    "rooted" if parent is None else "broken",
                    path[-1],
                    len(path) - 1,
                )
            )
    return rows
