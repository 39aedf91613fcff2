"""Brute-force reference implementation for similarity join tests."""

from itertools import combinations


def compute_components_and_degrees(ids, has_edge):
    """Map each ID to (minimum ID in its connected component, degree) by comparing all pairs."""
    neighbors = {node: set() for node in ids}
    for a, b in combinations(ids, 2):
        if has_edge(a, b):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in ids}
