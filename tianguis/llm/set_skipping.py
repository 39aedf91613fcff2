"""An exact Jaccard self-join of the sets in one task, using set relations to skip work.

*Index skipping.* Each token's inverted list is split into blocks by set size, and each block is sorted by
the token's position in its set. The first entry whose position is too late to reach the threshold prunes
the rest of its block, and all blocks that fail the size filter are skipped together.

*Answer skipping.* A set that is similar to an already probed set does not probe the index. Its overlaps
are derived from that set's, adjusted using the inverted lists of the few tokens in which the two differ.

See Wang et al., "Leveraging set relations in exact set similarity join", 2017.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tianguis.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)

UNKNOWN = -1


def min_candidate_size(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum size of a set similar to one of this size, which is also their minimum overlap."""
    return -(-size * threshold.numerator // threshold.denominator)


class SkippingJoin:
    """An inverted index of non-empty sets, given as a flat array of each set's distinct ``values``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        self._stride = int(self._sizes.max()) + 2
        self.n_probed = self.n_derived = 0

        # Assign token ids by ascending frequency and sort each set by token id.
        set_ids = parent_indices(bounds)
        by_value = np.argsort(values)
        list_starts = np.flatnonzero(run_start_mask(values[by_value]))
        counts = np.diff(list_starts, append=len(values))
        by_frequency = np.argsort(counts, kind="stable")
        self._holders = set_ids[by_value]
        self._list_starts = list_starts[by_frequency]
        self._list_lengths = counts[by_frequency]
        token_ids = np.empty(len(list_starts), np.int64)
        token_ids[by_frequency] = np.arange(len(list_starts))
        self._tokens = np.sort(
            self._holders * len(list_starts) + np.repeat(token_ids, counts)
        ) - set_ids * len(list_starts)
        self._marked = np.zeros(len(list_starts), bool)

        self._prefix_lengths = (
            self._sizes - min_candidate_size(self._sizes, threshold) + 1
        )
        entries = concat_ranges(bounds[:-1], self._prefix_lengths)
        entry_set_ids = set_ids[entries]
        positions = entries - bounds[entry_set_ids]
        block_keys = self._tokens[entries] * self._stride + self._sizes[entry_set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_start_mask(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            order
        ]
        self._entry_sets = entry_set_ids[order]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to reach the threshold."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def _probe(self, set_id: int) -> np.ndarray:
        """Return the candidates for this set that pass the prefix, size and position filters."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        size = self._sizes[set_id]
        prefix = self._set(set_id)[: self._prefix_lengths[set_id]]
        max_sizes = np.minimum(
            (size - np.arange(len(prefix))) * (numerator + denominator) // numerator
            - size,
            self._stride - 1,
        )
        first_block = self._blocks.searchsorted(
            prefix * self._stride + min_candidate_size(size, self._threshold)
        )
        stop_block = self._blocks.searchsorted(
            prefix * self._stride + max_sizes, "right"
        )
        blocks = concat_ranges(first_block, np.maximum(stop_block - first_block, 0))

        set_sizes = self._blocks[blocks] % self._stride
        starts = self._block_starts[blocks]
        max_positions = set_sizes - self._needed(size, set_sizes)
        stops = self._entry_keys.searchsorted(
            blocks * self._stride + max_positions, "right"
        )
        return sorted_distinct(self._entry_sets[concat_ranges(starts, stops - starts)])

    def _count_marked(self, set_ids: np.ndarray) -> np.ndarray:
        """Count the marked tokens in each of the given sets."""
        hits = self._marked[
            self._tokens[concat_ranges(self._bounds[set_ids], self._sizes[set_ids])]
        ]
        return np.add.reduceat(
            hits, lengths_to_offsets(self._sizes[set_ids])[:-1], dtype=np.int64
        )

    def _count_held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        set_ids = self._holders[
            concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))

    def _derive(
        self,
        set_id: int,
        model: int,
        overlaps: np.ndarray,
        reference_matches: np.ndarray,
    ) -> np.ndarray:
        """Derive a set's matches from those of the reference set ``model``, which must be marked and no larger.

        A candidate that does not match the reference set can match this one only if its overlap increases.
        """
        tokens = self._set(set_id)
        reference_tokens = self._set(model)
        missing_tokens = reference_tokens[
            tokens.take(tokens.searchsorted(reference_tokens), mode="clip")
            != reference_tokens
        ]
        overlap_delta = self._count_held(
            tokens[~self._marked[tokens]]
        ) - self._count_held(missing_tokens)
        is_candidate = overlap_delta > 0
        is_candidate[reference_matches] = True
        candidates = np.flatnonzero(is_candidate)
        uncached = candidates[overlaps[candidates] == UNKNOWN]
        if len(uncached):
            overlaps[uncached] = self._count_marked(uncached)
        return candidates[
            overlaps[candidates] + overlap_delta[candidates]
            >= self._needed(len(tokens), self._sizes[candidates])
        ]

    def answers(self, query_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each set selected by ``query_mask`` with the ids of all similar sets, including itself."""
        pending = query_mask.copy()
        for reference_id in np.argsort(self._sizes, kind="stable").tolist():
            if not pending[reference_id]:
                continue
            pending[reference_id] = False
            self._marked[self._set(reference_id)] = True
            candidates = self._probe(reference_id)
            overlaps = np.full(len(self._sizes), UNKNOWN)
            overlaps[candidates] = self._count_marked(candidates)
            matches = candidates[
                overlaps[candidates]
                >= self._needed(self._sizes[reference_id], self._sizes[candidates])
            ]
            self.n_probed += 1
            yield reference_id, matches

            for set_id in matches[pending[matches]].tolist():
                pending[set_id] = False
                self.n_derived += 1
                yield set_id, self._derive(set_id, reference_id, overlaps, matches)
            self._marked[self._set(reference_id)] = False
