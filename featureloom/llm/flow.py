"""Primal-dual minimum-cost flow solver for small networks."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Edge:
    """Residual graph edge with remaining capacity `room`. Pushing along `reverse` cancels its flow."""

    head: Hashable
    room: int
    cost: int
    reverse: "Edge" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        return self.reverse.room


class FlowNetwork:
    """Directed graph with integer capacities and non-negative costs."""

    def __init__(self):
        self._edges: dict[Hashable, list[Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Edge:
        forward = Edge(head, capacity, cost)
        backward = Edge(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._edges[tail].append(forward)
        self._edges[head].append(backward)
        return forward

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow by repeatedly saturating all shortest paths."""
        while sink in (distances := self._distances(source)):
            admissible = {
                node: [
                    edge
                    for edge in reversed(self._edges[node])
                    if edge.room
                    and distances[edge.head] == (cost + edge.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while self._push(admissible, source, sink, math.inf):
                pass

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the cost and hop count of the shortest residual path to each reachable node."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for edge in self._edges[node]:
                new_distance = (cost + edge.cost, hops + 1)
                if edge.room and new_distance < distances.get(edge.head, (math.inf, 0)):
                    distances[edge.head] = new_distance
                    queue.append(edge.head)
        return distances

    def _push(
        self, admissible: dict, node: Hashable, sink: Hashable, limit: float
    ) -> int:
        """Push up to `limit` along one augmenting path, pruning saturated and dead-end edges."""
        if node == sink:
            return int(limit)
        edges = admissible[node]
        while edges:
            edge = edges[-1]
            if edge.room and (
                pushed := self._push(admissible, edge.head, sink, min(limit, edge.room))
            ):
                edge.room -= pushed
                edge.reverse.room += pushed
                return pushed
            edges.pop()
        return 0
