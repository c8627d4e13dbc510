"""Data mix optimisation: per-source token targets and the min-cost flow that meets them."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
MembershipPattern = tuple[Source, ...]
Flows = dict[MembershipPattern, dict[Source, int]]


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit to the rest."""
    targets = dict.fromkeys(limits, 0.0)
    weighted_sources = [source for source in limits if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps: int,
) -> Flows:
    """Compute a min-cost max-flow from membership patterns to their sources' quotas.

    Each pattern supplies its tokens up to ``max_epochs`` times, through ``steps`` arcs of
    increasing cost per epoch, which makes the repetition cost convex. All other arcs have zero
    cost, so the shortest augmenting path always starts with the cheapest arc that can still reach
    an unmet quota. Successive shortest paths therefore reduces to saturating arcs level by level.
    """
    network = _FlowNetwork(sizes, quotas)
    for level in range(1, max_epochs * steps + 1):
        for pattern, size in sizes.items():
            capacity = size * level // steps - sum(network.routes[pattern].values())
            while capacity and (pushed := network.augment(pattern, capacity)):
                capacity -= pushed
    return network.routes


class _FlowNetwork:
    def __init__(
        self, patterns: Mapping[MembershipPattern, int], quotas: Mapping[Source, int]
    ):
        self.routes: Flows = {
            pattern: dict.fromkeys(pattern, 0) for pattern in patterns
        }
        self._unmet = dict(quotas)
        self._closed: set[Source] = set()
        self._shared: dict[Source, list[MembershipPattern]] = defaultdict(list)
        for pattern in patterns:
            for source in pattern if len(pattern) > 1 else ():
                self._shared[source].append(pattern)

    def augment(self, start_pattern: MembershipPattern, capacity: int) -> int:
        """Push up to ``capacity`` tokens from ``start_pattern``, rerouting other flow as needed."""
        # Maps each visited source to the pattern that would supply it and the previous source on
        # the path. BFS roots are their own predecessor.
        parents = {
            source: (start_pattern, source)
            for source in start_pattern
            if source not in self._closed
        }
        queue = deque(parents)
        while queue:
            source = queue.popleft()
            if self._unmet[source]:
                return self._push(parents, source, capacity)
            for pattern in self._shared[source]:
                for neighbour in pattern if self.routes[pattern][source] else ():
                    if neighbour not in parents and neighbour not in self._closed:
                        parents[neighbour] = (pattern, source)
                        queue.append(neighbour)
        self._closed.update(parents)
        return 0

    def _push(
        self,
        parents: dict[Source, tuple[MembershipPattern, Source]],
        end: Source,
        capacity: int,
    ) -> int:
        path, source = [], end
        while (from_source := parents[source][1]) != source:
            path.append((parents[source][0], from_source, source))
            source = from_source
        amount = min(
            capacity,
            self._unmet[end],
            *(self.routes[p][from_source] for p, from_source, _ in path),
        )
        self.routes[parents[source][0]][source] += amount
        for pattern, from_source, to_source in path:
            self.routes[pattern][from_source] -= amount
            self.routes[pattern][to_source] += amount
        self._unmet[end] -= amount
        return amount
