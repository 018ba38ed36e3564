"""Prefix-filter signatures built from token combinations (after Wang, Xiao et al., SIGMOD 2016).

Tokens are sorted in a global order, rarest first. If a set must share ``overlap`` of its ``size``
tokens with a match, at most ``size - overlap`` of them can be missing from that match. The prefix
is extended until at least one signature survives that many deletions, so two similar sets always
share a signature.

Rare tokens are indexed individually. Frequent tokens are indexed only in pairs or triples, which
are far more selective. Each frequency class is hash-partitioned into lanes, and combinations are
formed within a lane. Larger sets get more lanes, which keeps the number of signatures linear in
the prefix length.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from swellcast.llm.hashing import mix_hashes


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix signature scheme for a Jaccard ``threshold``.

    A token that occurs in more than ``class_limits[k - 2]`` sets is indexed in ``k``-combinations.
    """

    threshold: Fraction
    class_limits: tuple[int, ...] = (16, 256)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of ``size`` tokens needs to meet the threshold."""
        return math.ceil(self.threshold * size)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute the signatures of a set of ``size`` tokens.

        ``tokens`` contains only the tokens that also occur in other sets, and ``frequencies`` their
        document frequencies. The smaller set of a pair determines the lane count, so signatures are
        generated for every power-of-two size range that a smaller match could fall in.
        """
        order = np.lexsort((tokens, frequencies))
        tokens = tokens[order].view(np.uint64)
        arities = 1 + np.searchsorted(self.class_limits, frequencies[order])
        min_overlap = self.least_overlap(size)
        # Tokens unique to this set sort first and never match, so they already count as deletions.
        max_deletions = len(tokens) - min_overlap
        levels = range(min_overlap.bit_length() - 1, size.bit_length())
        signature_arrays = [
            _prefix_signatures(tokens, arities, max_deletions, num_lanes)
            for num_lanes in {self._lanes(1 << level) for level in levels}
        ]
        return np.unique(np.concatenate(signature_arrays))

    def _lanes(self, size: int) -> int:
        """Return the lane count per frequency class; 0 if the set is too small for combinations."""
        min_overlap = self.least_overlap(size)
        overhead_per_lane = max(1, sum(range(len(self.class_limits) + 1)))
        return min(
            max(1, (size - min_overlap) // 2), (min_overlap - 1) // overhead_per_lane
        )


def _prefix_signatures(
    tokens: np.ndarray, arities: np.ndarray, max_deletions: int, num_lanes: int
) -> np.ndarray:
    """Return the signatures of the shortest prefix that retains one after any ``max_deletions``."""
    num_rare = np.count_nonzero(arities == 1) if num_lanes else len(tokens)
    if num_rare > max_deletions:
        return tokens[: max_deletions + 1]
    # A lane of n tokens retains a k-combination until n - k + 1 of them are deleted.
    coverage = num_rare
    tokens_by_lane = defaultdict(list)
    hash_sums = []
    for token, arity in zip(tokens[num_rare:].tolist(), arities[num_rare:].tolist()):
        lane = tokens_by_lane[arity, token % num_lanes]
        hash_sums += [
            sum(others, token) % (1 << 64) for others in combinations(lane, arity - 1)
        ]
        lane.append(token)
        coverage += len(lane) >= arity
        if coverage > max_deletions:
            break
    return np.concatenate(
        [tokens[:num_rare], mix_hashes(np.array(hash_sums, np.uint64))]
    )
