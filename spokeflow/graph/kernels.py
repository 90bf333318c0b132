"""In-memory graph kernels that each task runs on its own graph partition."""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa

from spokeflow.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Cases on a small network are solved in batches, sized so the arrays fit in the CPU cache.
_LINKS_PER_BATCH = 100_000
_UNLIMITED = 2**62


def push_visits(
    edges: pa.Table, sources: pa.Table, damping: float, tolerance: float
) -> pa.Table:
    """Propagate each source's ``pending`` visits along the block's edges until convergence.

    Returns the visits each node received (``arrived``) and the residual (``not_passed_on``) left at nodes
    with edges in other blocks. Negative visits cancel previously propagated ones.
    """
    nodes, source, target = _index_nodes(edges)
    weight = edges["weight"].to_numpy()
    out_weight = _to_node_array(nodes, sources, "out_weight", 0.0)
    transition_prob = damping * weight / out_weight[source]
    is_local = (out_weight > 0) & (
        np.bincount(source, weight, len(nodes)) == out_weight
    )

    visits = np.zeros(len(nodes))
    residual = _to_node_array(nodes, sources, "pending", 0.0)
    while np.abs(residual).max() > tolerance:
        incoming = np.bincount(target, residual[source] * transition_prob, len(nodes))
        visits += incoming
        residual = np.where(is_local, incoming, 0.0)
    return pa.table(
        {
            "node": nodes,
            "arrived": visits,
            "not_passed_on": np.where(is_local, 0.0, visits),
        }
    )


def relax_distances(edges: pa.Table, sources: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from the ``is_open`` sources and return only the improved distances."""
    nodes, source, target = _index_nodes(edges)
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        source.tolist(), target.tolist(), edges["weight"].to_pylist()
    ):
        adjacency[src].append((dst, length))

    initial_distances = _to_node_array(nodes, sources, "distance", np.inf)
    best_distances = initial_distances.tolist()
    is_open = _to_node_array(nodes, sources, "is_open", False)
    queue = sorted(
        (best_distances[node], node) for node in np.flatnonzero(is_open).tolist()
    )
    while queue:
        distance, node = heapq.heappop(queue)
        if distance > best_distances[node]:
            continue
        for dst, length in adjacency[node]:
            if distance + length < best_distances[dst]:
                best_distances[dst] = distance + length
                heapq.heappush(queue, (best_distances[dst], dst))
    is_improved = np.array(best_distances) < initial_distances
    return pa.table(
        {"node": nodes[is_improved], "distance": np.array(best_distances)[is_improved]}
    )


def solve_min_cost_flow(
    edges: pa.Table, surpluses: pa.Table, approx_factor: float
) -> pa.Table:
    """Compute edge flows (``units``) that balance ``surplus`` per ``case``, within ``approx_factor`` of minimum cost."""
    edges = edges.sort_by([("source", "ascending"), ("target", "ascending")])
    nodes, source, target = _index_nodes(edges)
    cases = surpluses["case"].combine_chunks().dictionary_encode(null_encoding="encode")
    case_idx = cases.indices.to_numpy()
    node_idx = np.searchsorted(nodes, surpluses["node"].to_numpy())
    amount = surpluses["surplus"].to_numpy()
    batch_size = max(1, _LINKS_PER_BATCH // len(edges))
    results = []
    network = _FlowNetwork(
        source,
        target,
        edges["length"].to_numpy(),
        min(batch_size, len(cases.dictionary)),
    )
    for offset in range(0, len(cases.dictionary), batch_size):
        surplus = np.zeros((network.copies, len(nodes)), np.int64)
        in_batch = (case_idx >= offset) & (case_idx < offset + batch_size)
        surplus[case_idx[in_batch] - offset, node_idx[in_batch]] = amount[in_batch]
        flow = network.cheapest_flow(surplus.ravel(), approx_factor)
        active_arcs = np.flatnonzero(flow > 0)
        copy_idx, source_idx = np.divmod(network.tail[active_arcs], len(nodes))
        endpoints = nodes[source_idx], nodes[network.head[active_arcs] % len(nodes)]
        columns = [
            cases.dictionary.take(offset + copy_idx),
            *endpoints,
            flow[active_arcs],
            network.length[active_arcs],
        ]
        results.append(
            pa.table(columns, ["case", "source", "target", "units", "length"])
        )
    return pa.concat_tables(results)


class _FlowNetwork:
    """Disjoint copies of a connected graph, one per case. Each edge is two arcs; ``twin`` indexes the reverse arc."""

    def __init__(
        self, source: np.ndarray, target: np.ndarray, length: np.ndarray, copies: int
    ):
        num_nodes = max(source.max(), target.max()) + 1
        offsets = np.arange(copies) * num_nodes
        tail = np.concatenate(
            [np.add.outer(offsets, endpoint).ravel() for endpoint in (source, target)]
        )
        order = np.argsort(tail, kind="stable")
        self.copies = copies
        self.tail = tail[order]
        self.length = length[order % len(length)]
        self.twin = np.argsort(order)[(order + len(order) // 2) % len(order)]
        self.head = self.tail[self.twin]
        self.degree = np.bincount(tail)
        self.arcs_end = np.cumsum(self.degree)
        # Scale costs so that sums of finite lengths cannot overflow.
        self.cost = self.length / np.sqrt(length.max())
        # Shortest-path tree rooted at the highest-degree node.
        _, self.spokes = self._forest(offsets + self.degree.argmax(), self.cost)

    def cheapest_flow(self, surplus: np.ndarray, approx_factor: float) -> np.ndarray:
        """Compute an approximate min-cost flow. Each arc's flow is the negative of its reverse arc's."""
        flow = np.zeros(len(self.tail), np.int64)
        potential = np.zeros(len(surplus))
        direction = 1
        while surplus.any():
            self._serve_nearest(direction, flow, surplus, potential)
            self._finish_if_proven(approx_factor, flow, surplus, potential)
            direction = -direction
        return flow

    def _serve_nearest(
        self,
        direction: int,
        flow: np.ndarray,
        surplus: np.ndarray,
        potential: np.ndarray,
    ) -> None:
        """Augment flow to each deficit node from its nearest surplus node, swapping roles if ``direction`` is -1.

        Cancelling flow has negative cost. Potentials still differ by at most the edge cost, with equality if it has flow.
        """
        cancels_flow = flow < 0 if direction > 0 else flow > 0
        signed_potential = direction * potential
        reduced_cost = np.where(cancels_flow, -self.cost, self.cost) + (
            signed_potential[self.head] - np.repeat(signed_potential, self.degree)
        )
        distance, parent_arc = self._forest(
            np.flatnonzero(direction * surplus > 0),
            np.maximum(reduced_cost, 0, out=reduced_cost),
        )
        potential -= direction * np.where(parent_arc < 0, 0, distance)
        capacity = np.where(
            cancels_flow[parent_arc], np.abs(flow[parent_arc]), _UNLIMITED
        )
        arcs, units = self._draw(
            np.maximum(-direction * surplus, 0), parent_arc, capacity
        )
        self._send(arcs, direction * units, flow, surplus)

    def _finish_if_proven(
        self,
        approx_factor: float,
        flow: np.ndarray,
        surplus: np.ndarray,
        potential: np.ndarray,
    ) -> None:
        """Route remaining surplus over ``spokes`` in copies whose cost stays within ``approx_factor`` of the lower bound."""
        arcs, units = self._draw(
            -surplus, self.spokes, np.full(len(surplus), _UNLIMITED)
        )
        active_arcs = np.flatnonzero(flow > 0)
        current_cost = self._per_copy(active_arcs, flow[active_arcs])
        remaining_cost = self._per_copy(
            arcs, np.abs(flow[arcs] + units) - np.abs(flow[arcs])
        )
        lower_bound = current_cost + (surplus * potential).reshape(self.copies, -1).sum(
            axis=1
        )
        is_within_bound = (
            current_cost + remaining_cost <= approx_factor * lower_bound
        )[self._copy(arcs)]
        self._send(arcs[is_within_bound], units[is_within_bound], flow, surplus)

    def _forest(
        self, roots: np.ndarray, cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a shortest-path forest: each node's distance from the nearest root and its parent arc (-1 if none)."""
        distance = np.full(len(self.degree), np.inf)
        parent_arc = np.full(len(self.degree), -1)
        frontier = roots
        distance[roots] = 0
        while len(frontier):
            degree = self.degree[frontier]
            arcs = np.repeat(self.arcs_end[frontier] - np.cumsum(degree), degree)
            arcs += np.arange(len(arcs))
            head = self.head[arcs]
            new_distance = np.repeat(distance[frontier], degree) + cost[arcs]
            improved_idx = np.flatnonzero(new_distance < distance[head])
            arcs = arcs[improved_idx]
            head = head[improved_idx]
            new_distance = new_distance[improved_idx]
            np.minimum.at(distance, head, new_distance)
            is_best = new_distance == distance[head]
            parent_arc[head[is_best]] = arcs[is_best]
            frontier = np.sort(head[parent_arc[head] == arcs])
        return distance, parent_arc

    def _draw(
        self, demand: np.ndarray, parent_arc: np.ndarray, capacity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propagate demand towards the forest's roots, subject to arc capacity. Return the arcs used and their flow."""
        inflow = np.zeros_like(demand)
        frontier = np.flatnonzero(demand)
        while len(frontier := frontier[parent_arc[frontier] >= 0]):
            units = np.minimum(demand[frontier], capacity[frontier] - inflow[frontier])
            parent = self.tail[parent_arc[frontier]]
            inflow[frontier] += units
            demand[frontier] = 0
            np.add.at(demand, parent, units)
            frontier = np.unique(parent[units != 0])
        return parent_arc[inflow != 0], inflow[inflow != 0]

    def _send(
        self, arcs: np.ndarray, units: np.ndarray, flow: np.ndarray, surplus: np.ndarray
    ) -> None:
        flow[arcs] += units
        flow[self.twin[arcs]] -= units
        np.subtract.at(surplus, self.tail[arcs], units)
        surplus[self.head[arcs]] += units

    def _per_copy(self, arcs: np.ndarray, units: np.ndarray) -> np.ndarray:
        return np.bincount(self._copy(arcs), units * self.cost[arcs], self.copies)

    def _copy(self, arcs: np.ndarray) -> np.ndarray:
        return arcs // (len(self.tail) // self.copies)


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node ids and each edge's source and target indices into them."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return nodes, indices[: len(edges)], indices[len(edges) :]


def _to_node_array(
    nodes: np.ndarray, table: pa.Table, column: str, default: float | bool
) -> np.ndarray:
    values = np.full(len(nodes), default)
    values[np.searchsorted(nodes, table["node"].to_numpy())] = table[column].to_numpy()
    return values
