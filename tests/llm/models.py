"""Plain Python models that the corpus operators are compared with."""


def components(nodes, linked) -> dict:
    """Smallest reachable node by node, comparing all pairs."""
    nodes = sorted(set(nodes))
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {n: top(n) for n in nodes}


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
