"""Brute-force reference implementations of the algorithms that have no SQL definition."""


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def connected_component_roots(groups):
    """Merge overlapping groups with union-find and map each node to the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for group in groups:
        roots = set(map(find_root, group))
        parent.update(dict.fromkeys(roots, min(roots)))
    return {node: find_root(node) for node in parent}
