"""Pure Python reference implementations of the graph algorithms, for small graphs."""

from collections import defaultdict
from collections.abc import Iterable

AdjacencySets = dict[int, set[int]]


def build_adjacency_sets(
    edges: Iterable[tuple[int, int]], self_loops: bool = False
) -> AdjacencySets:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if self_loops or src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def step(adjacency: AdjacencySets, nodes: Iterable[int]) -> set[int]:
    return {neighbor for node in nodes for neighbor in adjacency.get(node, ())}


def shortest_path_length(
    adjacency: AdjacencySets, src: int, dst: int, max_hops: int
) -> int | None:
    frontier = {src}
    for length in range(1, max_hops + 1):
        frontier = step(adjacency, frontier)
        if dst in frontier:
            return length
    return None


def core_numbers(adjacency: AdjacencySets) -> dict[int, int]:
    remaining, cores, k = set(adjacency), {}, 0
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(adjacency[node] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree_nodes, k)
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return cores
