"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each possible element has a *weight* by *rank* quarter plane of pseudorandom points (darts), whose positions depend only
on hashes. A set hits the darts that lie below its weights. Each dart maps to one signature coordinate, and each
coordinate keeps the hit dart with the minimum rank. Two sets then agree on a coordinate with a probability equal to
their weighted Jaccard similarity. The plane is partitioned into dyadic regions, so only low-rank darts are generated:
about ``k log k`` per set, regardless of its size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import mix64, find_runs, ragged_indices
from tremorlake.llm.words import Words

# Poisson(1) CDF scaled to the uint64 range, used to map a hash to the number of darts in a unit area.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """``n_sets`` weighted sets stored as parallel arrays sorted by set index (``owner``). Weights are positive."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    n_sets: int

    @classmethod
    def of_shingles(cls, texts: pa.Array, n_words: int) -> "WeightedSets":
        """Build each text's set of ``n_words``-word shingles, weighted by frequency. A shorter text is one shingle."""
        words = Words.caseless(texts)
        hashes, counts = words.hashes(), words.counts
        set_idx, position = ragged_indices(np.maximum(counts - n_words + 1, counts > 0))
        starts = words.bounds[set_idx] + position
        shingles = np.zeros(len(set_idx), np.uint64)
        text_lengths = counts[set_idx]
        for offset in range(n_words):
            shingles = mix64(shingles) + hashes.take(starts + offset, mode="clip") * (
                offset < text_lengths
            )
        unique_shingles, shingle_idx = np.unique(shingles, return_inverse=True)
        pair_keys = np.sort(set_idx * len(unique_shingles) + shingle_idx)
        starts, weight = find_runs(pair_keys)
        set_idx, shingle_idx = np.divmod(
            pair_keys[starts], max(len(unique_shingles), 1)
        )
        return cls(set_idx, unique_shingles[shingle_idx], weight, len(counts))

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.owner, self.weight, self.n_sets)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into unit-weight elements and return the set index and hash of each.

        Unweighted Jaccard similarity on the expanded sets equals weighted Jaccard similarity on the originals.
        """
        entry_idx, occurrence = ragged_indices(self.weight)
        return self.owner[entry_idx], (
            mix64(self.element[entry_idx]) + occurrence.view(np.uint64)
        ).view(np.int64)


def signatures(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Return one row of ``n_coordinates`` dart fingerprints per set. Empty sets get all zeros."""
    signature = np.zeros((sets.n_sets, n_coordinates), np.uint64)
    total_weights = sets.totals
    is_pending = total_weights > 0
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while is_pending.any():
        pending_entries = np.flatnonzero(is_pending[sets.owner])
        set_idx = sets.owner[pending_entries]
        entry_idx, rank, fingerprint = _generate_darts(
            sets.element[pending_entries],
            sets.weight[pending_entries],
            n_darts / total_weights[set_idx],
        )
        cell_idx = set_idx[entry_idx] * n_coordinates + (
            fingerprint % n_coordinates
        ).view(np.int64)
        min_rank = np.full(signature.size, np.inf)
        np.minimum.at(min_rank, cell_idx, rank)
        is_min = rank == min_rank[cell_idx]
        signature.ravel()[cell_idx[is_min]] = fingerprint[is_min]
        is_pending &= np.isinf(min_rank).reshape(signature.shape).any(axis=1)
        n_darts *= 2
    return signature


def _generate_darts(
    element: np.ndarray, weight: np.ndarray, max_rank: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entry index, rank and fingerprint of each dart below its entry's ``weight`` and ``max_rank``.

    Region ``(w, r)`` starts at weight ``2**w - 1`` and rank ``2**r - 1``, with width ``2**w`` and height ``2**r``. It
    is divided into a grid of unit areas with ``2**r`` columns and ``2**w`` rows.
    """
    rank_levels = np.frexp(1 + max_rank)[1]
    entry_idx, region_idx = ragged_indices(np.frexp(np.ceil(weight))[1] * rank_levels)
    weight_level, rank_level = np.divmod(region_idx, rank_levels[entry_idx])
    region_width = np.exp2(weight_level)
    region_height = np.exp2(rank_level)
    weight_limit = weight[entry_idx] - (region_width - 1)
    rank_limit = max_rank[entry_idx] - (region_height - 1)
    area_width = region_width / region_height
    n_columns = np.minimum(np.ceil(weight_limit / area_width), region_height).astype(
        np.int64
    )
    n_rows = np.clip(np.ceil(rank_limit * area_width), 0, region_width).astype(np.int64)
    region_hash = mix64(
        element[entry_idx] + (weight_level << 8 | rank_level).view(np.uint64)
    )

    region_idx, area_idx = ragged_indices(n_columns * n_rows)
    column, row = np.divmod(area_idx, n_rows[region_idx])
    area_hash = mix64(region_hash[region_idx] + (column << 32 | row).view(np.uint64))

    area_idx, dart_idx = ragged_indices(
        np.searchsorted(_POISSON_CDF_THRESHOLDS, area_hash)
    )
    region_idx = region_idx[area_idx]
    position_hash = mix64(area_hash[area_idx] + dart_idx.view(np.uint64))
    weight_offset = (column[area_idx] + (position_hash >> 32) / 2**32) * area_width[
        region_idx
    ]
    rank_offset = (row[area_idx] + (position_hash % 2**32) / 2**32) / area_width[
        region_idx
    ]
    is_hit = (weight_offset < weight_limit[region_idx]) & (
        rank_offset < rank_limit[region_idx]
    )
    region_idx = region_idx[is_hit]
    return (
        entry_idx[region_idx],
        region_height[region_idx] - 1 + rank_offset[is_hit],
        mix64(position_hash[is_hit]),
    )
