"""Minimum-cost binary labelling of a graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity connects the source to the node; a negative one connects the node
    to the sink. Edges are undirected ``(u, v, capacity)`` tuples.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, source_side
            )
            if end is None:
                # No later augmenting path can pass through nodes that cannot reach the sink.
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for tail, head in path)
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None
