"""Min-cost flow allocation of words from document pools to the quotas of their data sources.

The network connects a start node to each pool, each pool to its sources, and each source to the sink through an
arc whose capacity is the source's quota. Making ``r`` passes over a pool of ``n`` words costs ``n * r**2``. This
convex cost is modelled as parallel arcs into the pool with increasing costs, each carrying a fraction of a pass.

All other arcs have zero cost, so an augmenting path costs the same as its first arc. The successive shortest path
algorithm, which finds a min-cost flow, therefore reduces to saturating those arcs in order of increasing cost.
"""

from collections import Counter, deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_PASS = 16


class _FlowNetwork:
    def __init__(
        self, memberships: Sequence[Sequence[Hashable]], quotas: Mapping[Hashable, int]
    ):
        self._memberships = memberships
        self._room = dict(quotas)
        self.received: dict[Hashable, Counter] = {
            source: Counter() for source in quotas
        }
        # Sources with no residual path to the sink. Later augmentations cannot create one.
        self._dead_ends: set[Hashable] = set()

    def _path(self, pool: int) -> list[tuple[int, Hashable]]:
        """Find an augmenting path of (pool, source) arcs that ends at a source with remaining quota.

        Each pool after the first reroutes flow away from the previous source.
        """
        paths = {
            source: [(pool, source)]
            for source in self._memberships[pool]
            if source not in self._dead_ends
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._room[source]:
                return paths[source]
            for supplier in +self.received[source]:
                for next_source in self._memberships[supplier]:
                    if next_source not in paths and next_source not in self._dead_ends:
                        paths[next_source] = [*paths[source], (supplier, next_source)]
                        queue.append(next_source)
        self._dead_ends.update(paths)
        return []

    def push(self, pool: int, num_words: int) -> None:
        """Push up to ``num_words`` of flow from the pool along augmenting paths."""
        while num_words and (path := self._path(pool)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            flow = min(
                num_words,
                self._room[last_source],
                *(self.received[source][p] for p, source in reverse_arcs),
            )
            for supplier, source in path:
                self.received[source][supplier] += flow
            for supplier, source in reverse_arcs:
                self.received[source][supplier] -= flow
            self._room[last_source] -= flow
            num_words -= flow


def solve_min_cost_flow(
    memberships: Sequence[Sequence[Hashable]],
    sizes: Sequence[int],
    quotas: Mapping[Hashable, int],
    max_passes: int,
) -> list[dict[Hashable, int]]:
    """Return the number of words each pool allocates to each of its sources in a min-cost maximum flow."""
    network = _FlowNetwork(memberships, quotas)
    for step in range(max_passes * STEPS_PER_PASS):
        for pool, size in enumerate(sizes):
            network.push(
                pool,
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS,
            )
    return [
        {
            source: network.received[source][pool]
            for source in sources
            if network.received[source][pool]
        }
        for pool, sources in enumerate(memberships)
    ]
