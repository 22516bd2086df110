"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence

FlowNetwork = list[dict[int, int]]


def find_min_cut_labels(
    unary_costs: Sequence[int], pairwise_costs: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label each node True or False to minimize the total cost.

    A positive unary cost penalizes labelling its node False, and a negative one penalizes True. A
    pairwise cost ``(u, v, cost)`` applies if its nodes get different labels. Unary costs become
    capacities from the source or to the sink, and the minimum cut gives the optimal labelling
    (Greig, Porteous and Seheult, 1989). Ties are broken by choosing the fewest True labels.
    """
    source = len(unary_costs)
    sink = len(unary_costs) + 1
    residual: FlowNetwork = [{} for _ in range(sink + 1)]
    for node, unary_cost in enumerate(unary_costs):
        tail, head = (source, node) if unary_cost > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(unary_cost), 0
    for u, v, cost in pairwise_costs:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while sink in (levels := _compute_bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _compute_bfs_levels(residual: FlowNetwork, source: int) -> dict[int, int]:
    """Return the distance from the source to each reachable node in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for head, capacity in residual[node].items():
            if capacity and head not in levels:
                levels[head] = levels[node] + 1
                queue.append(head)
    return levels


def _push_blocking_flow(
    residual: FlowNetwork, levels: dict[int, int], source: int, sink: int
) -> None:
    """Run one phase of Dinic's algorithm: augment until every shortest path has a saturated edge."""
    level_graph = {
        node: [head for head in residual[node] if levels.get(head) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in edges)
            for tail, head in edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            del path[1:]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
