"""Labelling of connected items by a minimum cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(scores: Sequence[float], edges: Iterable[tuple[int, int, float]]) -> list[bool]:
    """The labels with the lowest cost: items on the source's side of a minimum cut are true.

    An item with a score above 0 costs that much when it is false, one below 0
    as much when it is true.  An edge ``(a, b, weight)`` costs its weight when a
    and b differ.  Where two labellings cost the same, fewer items are true.
    """
    n = len(scores)
    source, sink = n, n + 1
    heads: list[int] = []
    left: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(heads))
        out[b].append(len(heads) + 1)
        heads.extend((b, a))
        left.extend((forth, back))

    for item, score in enumerate(scores):
        if score > 0:
            connect(source, item, score, 0.0)
        elif score < 0:
            connect(item, sink, -score, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = _levels(source, heads, left, out)
        if level[sink] < 0:
            return [level[item] >= 0 for item in range(n)]
        _block(source, sink, level, heads, left, out)


# Capacity below which an arc counts as full, so that rounding leaves no endless flows.
_FULL = 1e-9


def _levels(source: int, heads: list[int], left: list[float], out: list[list[int]]) -> list[int]:
    """Distance of every node from the source over arcs that aren't full; -1 if out of reach."""
    level = [-1] * len(out)
    level[source] = 0
    queue = [source]
    for node in queue:
        for arc in out[node]:
            if left[arc] > _FULL and level[heads[arc]] < 0:
                level[heads[arc]] = level[node] + 1
                queue.append(heads[arc])
    return level


def _block(source: int, sink: int, level: list[int], heads: list[int], left: list[float], out: list[list[int]]) -> None:
    """Send flow along shortest paths until none is left."""
    turn = [0] * len(out)
    path: list[int] = []
    node = source
    while True:
        if node == sink:
            flow = min(left[arc] for arc in path)
            for arc in path:
                left[arc] -= flow
                left[arc ^ 1] += flow
            full = next(i for i, arc in enumerate(path) if left[arc] <= _FULL)
            node = heads[path[full] ^ 1]
            del path[full:]
        elif turn[node] < len(out[node]):
            arc = out[node][turn[node]]
            if left[arc] > _FULL and level[heads[arc]] == level[node] + 1:
                path.append(arc)
                node = heads[arc]
            else:
                turn[node] += 1
        elif path:
            node = heads[path.pop() ^ 1]
            turn[node] += 1
        else:
            return
