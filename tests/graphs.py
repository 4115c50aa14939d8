"""Brute-force reference implementations of graph algorithms."""

from collections import Counter, defaultdict


def find_reachable_nodes(edges) -> dict[int, set[int]]:
    """Map each node to the set of nodes reachable from it, including itself."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = set(), {start}
        while frontier:
            reachable[start] |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - reachable[start]
    return reachable


def groups(edges) -> list[tuple]:
    """Find connected components, returning (node, minimum member, component size) for each node."""
    undirected_edges = [*edges, *(edge[::-1] for edge in edges)]
    return [
        (node, min(members), len(members))
        for node, members in find_reachable_nodes(undirected_edges).items()
    ]


def rings(edges) -> list[tuple]:
    """Return (node, minimum member, component size) for nodes in strongly connected components of size two or more."""
    reachable = find_reachable_nodes(edges)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]


def find_root(parents: dict[int, int], node: int) -> tuple:
    """Return a node's (root, depth), or (None, None) if its parent chain contains a cycle."""
    for depth in range(len(parents) + 1):
        if node not in parents:
            return node, depth
        node = parents[node]
    return None, None


def page_rank(edges, iterations=20) -> list[tuple]:
    """Return (node, degree, PageRank score) for each node, treating edges as undirected."""
    undirected_edges = [*edges, *(edge[::-1] for edge in edges)]
    degrees = Counter(src for src, _ in undirected_edges)
    scores = {node: 1 / len(degrees) for node in degrees}
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in undirected_edges:
            contributions[dst] += scores[src] / degrees[src]
        scores = {
            node: 0.15 / len(degrees) + 0.85 * contributions[node] for node in degrees
        }
    return [(node, degrees[node], scores[node]) for node in degrees]


def sum_walk_weights(
    initial_weights: dict[tuple, float],
    edge_weights: dict[tuple, float],
    max_length: int,
) -> list[tuple]:
    """Return (origin, node, total weight, direct weight, shortest length) over walks of up to ``max_length`` edges."""
    out_edges = defaultdict(list)
    for (src, dst), edge_weight in edge_weights.items():
        out_edges[src].append((dst, edge_weight))
    totals = Counter()
    min_lengths = {}
    frontier = initial_weights
    for length in range(1, max_length + 1):
        next_frontier = Counter()
        for (origin, node), weight in frontier.items():
            totals[origin, node] += weight
            min_lengths.setdefault((origin, node), length)
            for dst, edge_weight in out_edges[node]:
                next_frontier[origin, dst] += weight * edge_weight
        frontier = next_frontier
    return [
        (*pair, total, initial_weights.get(pair, 0.0), min_lengths[pair])
        for pair, total in totals.items()
    ]
