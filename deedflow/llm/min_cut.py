"""Minimum-cost binary labelling of the nodes of a sparse graph via max-flow/min-cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises its total ``gains`` minus the capacity of the cut edges.

    A positive gain is the capacity of an edge from the source, and a negative gain that of an edge to the sink.
    ``edges`` are undirected ``(node, node, capacity)`` tuples. Flow is pushed from one node at a time along shortest
    augmenting paths. If a node with excess cannot reach a node with a deficit, every node reachable from it is
    permanently assigned to the source side and skipped in later searches.
    """
    excess = list(gains)
    on_source_side = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(gains)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Search breadth-first for a node with residual capacity to the sink. Return it, or None, and the predecessor map."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors
