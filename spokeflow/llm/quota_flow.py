"""Source quota allocation for a mix, and the min-cost flow of words that fills the quotas."""

from collections.abc import Sequence

_STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess by weight."""
    shares = [0.0] * len(weights)
    fill_order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: caps[i] / weights[i],
    )
    remaining_weight = sum(weights[i] for i in fill_order)
    for i in fill_order:
        shares[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        if shares[i] == caps[i]:
            total = total - caps[i]
            remaining_weight = remaining_weight - weights[i]
    return shares


def route_quotas(
    pattern_sizes: Sequence[int],
    sources_by_pattern: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_epochs: int,
) -> list[dict[int, int]]:
    """Compute a min-cost max-flow from patterns to sources and return each pattern's word count per source.

    Pattern ``p`` can supply its ``pattern_sizes[p]`` words up to ``max_epochs`` times, and only to
    ``sources_by_pattern[p]``. Supplying ``e`` epochs costs ``size * e ** 2``, approximated piecewise linearly, so
    each step is an arc with a higher unit cost than the previous one. All other arcs have zero cost, so successive
    shortest paths reduces to adding one step's arcs, augmenting until no path remains, and moving to the next step.
    """
    flows = [dict.fromkeys(sources, 0) for sources in sources_by_pattern]
    patterns_by_source = [[] for _ in quotas]
    for pattern, sources in enumerate(sources_by_pattern):
        for source in sources:
            patterns_by_source[source].append(pattern)

    unmet_demand = list(quotas)
    for step in range(1, max_epochs * _STEPS_PER_EPOCH + 1):
        residual_capacity = [
            size * step // _STEPS_PER_EPOCH - sum(outflows.values())
            for size, outflows in zip(pattern_sizes, flows)
        ]
        for source in range(len(quotas)):
            while unmet_demand[source] and (
                pushed := _augment_flow(
                    source,
                    unmet_demand[source],
                    residual_capacity,
                    flows,
                    patterns_by_source,
                )
            ):
                unmet_demand[source] -= pushed
    return flows


def _augment_flow(
    target: int,
    demand: int,
    residual_capacity: list[int],
    flows: list[dict[int, int]],
    patterns_by_source: list[list[int]],
) -> int:
    """Push flow to ``target`` along the augmenting paths from one breadth-first search of the residual graph.

    When a source receives flow from a pattern with residual capacity, the same amount of its flow from a shared
    pattern can be rerouted to the next source on the path.
    """
    parents = {target: None}
    queue = [target]
    pushed = 0
    for source in queue:
        path, from_source = [], source
        while parents[from_source]:
            path.append((from_source, *parents[from_source]))
            from_source = path[-1][-1]
        for pattern in patterns_by_source[source]:
            amount = min(
                demand - pushed,
                residual_capacity[pattern],
                *(
                    flows[shared_pattern][from_source]
                    for from_source, shared_pattern, _ in path
                ),
            )
            residual_capacity[pattern] -= amount
            flows[pattern][source] += amount
            for from_source, shared_pattern, to_source in path:
                flows[shared_pattern][from_source] -= amount
                flows[shared_pattern][to_source] += amount
            if (pushed := pushed + amount) == demand:
                return pushed
            for neighbour, flow in flows[pattern].items():
                if flow and neighbour not in parents:
                    parents[neighbour] = (pattern, source)
                    queue.append(neighbour)
    return pushed
