"""Mixture planning: compute a target for each source and allocate document pools to meet it.

A pool is the set of documents that belong to exactly the same sources. Both functions operate on
per-pool or per-source totals, so their cost does not depend on the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pool = tuple[Source, ...]

# Number of times the repetition cost increases within each epoch over a pool.
STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping each source at ``max_epochs`` and redistributing excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        fair_share = remaining_budget * positive_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    pools: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pool, dict[Source, int]]:
    """Compute the maximum flow from pools to source quotas with the minimum repetition cost.

    Each pool's supply is split into steps of increasing per-token cost, and all other edges have
    zero cost. The shortest augmenting path therefore always starts at the cheapest step that can
    still reach an unmet quota, and the flow does not depend on the exact costs. Some quotas may
    remain unmet if the sources overlap too much.
    """
    network = _FlowNetwork(quotas)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pool, size in pools.items():
            network.supply(pool, size * step // STEPS_PER_EPOCH)
    return {
        pool: {source: network.drawn[source].get(pool, 0) for source in pool}
        for pool in pools
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.drawn: dict[Source, dict[Pool, int]] = {
            source: defaultdict(int) for source in quotas
        }
        self._sent: dict[Pool, int] = defaultdict(int)
        # A source with no path to an unmet quota never regains one, so later searches can skip it.
        self._dead_ends: set[Source] = set()

    def supply(self, pool: Pool, capacity: int) -> None:
        while self._sent[pool] < capacity and (path := self._path_from(pool)):
            reverse_edges = [
                (next_pool, source)
                for (_, source), (next_pool, _) in zip(path, path[1:])
            ]
            residuals = [
                self.drawn[source][next_pool] for next_pool, source in reverse_edges
            ]
            bottleneck = min(
                capacity - self._sent[pool], self.unmet[path[-1][1]], *residuals
            )
            for path_pool, source in path:
                self.drawn[source][path_pool] += bottleneck
            for next_pool, source in reverse_edges:
                self.drawn[source][next_pool] -= bottleneck
            self._sent[pool] += bottleneck
            self.unmet[path[-1][1]] -= bottleneck

    def _path_from(self, start: Pool) -> list[tuple[Pool, Source]]:
        """Find an augmenting path to an unmet quota with BFS, or return an empty list.

        Each ``(pool, source)`` edge adds flow to the source, freeing up the next pool on the path.
        """
        visited_sources = set()
        visited_pools = {start}
        queue = deque([(start, [])])
        while queue:
            pool, path = queue.popleft()
            for source in pool:
                if source in visited_sources or source in self._dead_ends:
                    continue
                visited_sources.add(source)
                if self.unmet[source]:
                    return [*path, (pool, source)]
                next_pools = [
                    p
                    for p, flow in self.drawn[source].items()
                    if flow and p not in visited_pools
                ]
                visited_pools.update(next_pools)
                queue.extend(
                    (next_pool, [*path, (pool, source)]) for next_pool in next_pools
                )
        self._dead_ends |= visited_sources
        return []
