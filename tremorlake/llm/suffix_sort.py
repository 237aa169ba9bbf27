"""Fixed-depth blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes at the cover's sampled positions are ranked once. All others are sorted one bucket at a time by their first
``PERIOD`` bytes only. For any two positions, some common offset below ``PERIOD`` maps both to sampled positions, so
remaining ties are resolved by looking up two ranks.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tremorlake.llm.arrays import is_run_start

PERIOD = 64
# A minimum-size set of residues whose pairwise differences cover every residue modulo PERIOD.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
BUCKET_SIZE = 2**15


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        self._text = np.frombuffer(text + bytes(3 * PERIOD), np.uint8)
        self._depth = depth
        # Cap the ranked prefix length so that comparisons stay within the depth at any cover offset.
        self._rank_depth = max(depth // PERIOD - 1, 0) * PERIOD
        self._ranks = self._rank_sample(len(text) // PERIOD + 2)
        is_sampled = np.isin(
            (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
        )
        self._steps = (is_sampled[:, None] & is_sampled[None, :]).argmax(axis=2)
        self._place_in_cover = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))

    def buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` by bucket, with a mask of suffixes that differ from their predecessor.

        Every suffix must have at least ``depth`` bytes.
        """
        sort_keys = self._leads(starts)
        splitters = np.unique(
            np.sort(sort_keys[::PERIOD])[:: max(bucket_size // PERIOD, 1)]
        )[1:]
        bucket_ids = np.searchsorted(splitters, sort_keys, "right")
        for bucket_id in range(len(splitters) + 1):
            suffixes = starts[bucket_ids == bucket_id]
            order, is_start = self._sort_heads(suffixes, min(PERIOD, self._depth))
            yield self._settle_ties(suffixes[order], is_start)

    def _strings(self, starts: np.ndarray, width: int) -> np.ndarray:
        return sliding_window_view(self._text, width)[starts].view(f"S{width}").ravel()

    def _leads(self, starts: np.ndarray) -> np.ndarray:
        """Return the first ``min(8, depth)`` bytes of each suffix as an order-preserving integer key."""
        return self._strings(starts, 8).view(">u8") >> np.uint64(
            8 * max(8 - self._depth, 0)
        )

    def _sort_heads(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Presort by integer key, which is much faster and gives the string sort nearly sorted input.
        key_order = np.argsort(self._leads(starts))
        prefixes = self._strings(starts[key_order], width)
        prefix_order = np.argsort(prefixes, kind="stable")
        return key_order[prefix_order], is_run_start(prefixes[prefix_order])

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which works because sampled positions repeat every period."""
        sample = (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        ranks = np.zeros(len(sample), np.int64)
        sorted_depth = 0
        while sorted_depth < self._rank_depth:
            step = min(sorted_depth, self._rank_depth - sorted_depth) or PERIOD
            if sorted_depth:
                rank_pairs = ranks * (len(sample) + 1)
                next_ranks = ranks[step // PERIOD * len(DIFFERENCE_COVER) :]
                rank_pairs[: len(next_ranks)] += next_ranks
                order = np.argsort(rank_pairs)
                is_start = is_run_start(rank_pairs[order])
            else:
                order, is_start = self._sort_heads(sample, PERIOD)
            ranks[order] = np.cumsum(is_start)
            sorted_depth += step
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % PERIOD]
        ]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that tied in the prefix sort, returning -1, 0 or 1 for each pair."""
        steps = self._steps[left % PERIOD, right % PERIOD]
        signs = np.sign(self._rank_at(left + steps) - self._rank_at(right + steps))
        tied = np.flatnonzero((signs == 0) & (left != right))
        left_tails, right_tails = (
            self._strings(
                starts[tied] + self._rank_depth, self._depth - self._rank_depth
            )
            for starts in (left, right)
        )
        differs = left_tails != right_tails
        signs[tied[differs]] = np.where(
            left_tails[differs] < right_tails[differs], -1, 1
        )
        return signs

    def _settle_ties(
        self, suffixes: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Break ties with a three-way quicksort, vectorized across all runs of equal prefixes."""
        is_start = np.append(is_start, True)
        tied = np.flatnonzero(~(is_start[:-1] & is_start[1:]))
        rng = np.random.default_rng(0)
        while tied.size:
            members = suffixes[tied]
            run_starts = np.flatnonzero(is_start[tied])
            run_ids = np.cumsum(is_start[tied]) - 1
            pivots = members[
                run_starts
                + (np.diff(run_starts, append=len(tied)) * rng.random()).astype(
                    np.int64
                )
            ]
            signs = self._compare(members, pivots[run_ids])
            order = np.argsort(3 * run_ids + signs, kind="stable")
            suffixes[tied], signs = members[order], signs[order]
            is_start[tied] |= is_run_start(signs)
            tied = tied[(signs != 0) & ~(is_start[tied] & is_start[tied + 1])]
        return suffixes, is_start[:-1]
