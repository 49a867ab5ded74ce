"""Brute-force reference implementations of the graph and similarity operators."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from os.path import commonprefix


def find_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for start in neighbours:
        if start not in components:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def find_root(parents: dict, node: Hashable) -> tuple:
    """Follow parent pointers from ``node`` and return the root, the hop count and whether a cycle was found."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return (
        (min(path[path.index(node) :]), None, True)
        if node in path
        else (node, len(path), False)
    )


def bounded_edit_distance(left: str, right: str) -> int | None:
    """Return the edit distance if it is 0 or 1, otherwise None."""
    if left == right:
        return 0
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return 1 if left[1:] in (right, right[1:]) or left == right[1:] else None
