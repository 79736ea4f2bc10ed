"""Exact Jaccard similarity self-join within one tile, with index-level and answer-level skipping.

Both techniques come from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Each set stores only the elements it shares with other sets, sorted in a global order.
Elements unique to a set are treated as sorting before the shared ones.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from pricewright.llm.batches import lengths_to_offsets, concat_ranges


class _Sets:
    """Sets stored as a flat array of dense element IDs, indexed by both set and element."""

    def __init__(self, elements: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        _, self.elements, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self.n_elements = len(frequencies)
        self.sizes = sizes
        self.offsets = lengths_to_offsets(lengths)
        self.owners = np.repeat(np.arange(len(sizes)), lengths)
        # Suffix length at each element of a set, including the element itself.
        self.remaining = self.offsets[1:][self.owners] - np.arange(len(elements))
        self._holders = self.owners[np.argsort(self.elements, kind="stable")]
        self._holder_offsets = lengths_to_offsets(frequencies)

    def span(self, set_id: int) -> slice:
        return slice(self.offsets[set_id], self.offsets[set_id + 1])

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        in_set = np.zeros(self.n_elements, bool)
        in_set[self.elements[self.span(set_id)]] = True
        indices = concat_ranges(self.offsets[other_ids], self.offsets[other_ids + 1])
        return np.bincount(
            self.owners[indices[in_set[self.elements[indices]]]],
            minlength=len(self.sizes),
        )[other_ids]

    def overlaps_with_difference(self, set_id: int, other_id: int) -> np.ndarray:
        """Return each set's overlap with the set difference ``set_id`` minus ``other_id``."""
        diff = np.setdiff1d(
            self.elements[self.span(set_id)],
            self.elements[self.span(other_id)],
            assume_unique=True,
        )
        postings = self._holders[
            concat_ranges(self._holder_offsets[diff], self._holder_offsets[diff + 1])
        ]
        return np.bincount(postings, minlength=len(self.sizes))

    def reach(
        self,
        threshold: Fraction,
        set_id: int,
        other_ids: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        union_sizes = self.sizes[set_id] + self.sizes[other_ids] - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator


class _SkippingIndex:
    """Inverted index of set prefixes. Each posting list has one block per set size, sorted by position in the set."""

    def __init__(self, sets: _Sets, threshold: Fraction):
        self._sets = sets
        self._overlap_share = threshold / (1 + threshold)
        sizes = sets.sizes[sets.owners]
        self._in_prefix = (
            sets.remaining * threshold.denominator >= sizes * threshold.numerator
        )
        positions = sizes - sets.remaining
        entries = np.flatnonzero(self._in_prefix)
        entries = entries[
            np.lexsort((positions[entries], sizes[entries], sets.elements[entries]))
        ]
        elements = sets.elements[entries]
        sizes = sizes[entries]
        is_block_start = (np.diff(elements, prepend=-1) != 0) | (
            np.diff(sizes, prepend=-1) != 0
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[is_block_start]
        self._first_blocks = np.searchsorted(
            elements[is_block_start], np.arange(sets.n_elements + 1)
        )
        self._stride = sets.sizes.max()
        self._places = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            entries
        ]
        self._owners = sets.owners[entries]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the IDs of the sets that pass the prefix and positional filters for ``set_id``."""
        span = self._sets.span(set_id)
        in_prefix = self._in_prefix[span]
        prefix = self._sets.elements[span][in_prefix]
        remaining = self._sets.remaining[span][in_prefix]
        start_blocks = self._first_blocks[prefix]
        end_blocks = self._first_blocks[prefix + 1]
        blocks = concat_ranges(start_blocks, end_blocks)
        remaining = np.repeat(remaining, end_blocks - start_blocks)
        sizes = self._block_sizes[blocks]
        overlap_ratio = self._overlap_share
        min_overlap = -(
            -(sizes + self._sets.sizes[set_id])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        can_match = np.minimum(remaining, sizes) >= min_overlap
        blocks = blocks[can_match]
        max_positions = (sizes - min_overlap)[can_match]
        # Entries in a block share a minimum overlap, so skip the rest once one fails the positional filter.
        stops = np.searchsorted(
            self._places, blocks * self._stride + max_positions, side="right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(self._block_starts[blocks], stops)])
        )


def similar_sets(
    elements: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's ID with the IDs of the sets that meet the similarity threshold, possibly including itself.

    Only pivots probe the index, using the threshold minus a radius. Jaccard distance is a metric, so
    a pivot's candidates include the matches of every neighbor within that radius. Each neighbor
    reuses the pivot's overlap counts, adjusted for the few elements in their symmetric difference.
    """
    sets = _Sets(elements, lengths, sizes)
    radius = min(2 * (1 - threshold), threshold / 2)
    index = _SkippingIndex(sets, threshold - radius)
    is_processed = np.zeros(len(sizes), bool)
    for pivot in np.argsort(sizes - lengths, kind="stable"):
        if is_processed[pivot]:
            continue
        is_processed[pivot] = True
        candidates = index.candidates(pivot)
        overlaps = sets.overlaps(pivot, candidates)
        yield pivot, candidates[sets.reach(threshold, pivot, candidates, overlaps)]
        for neighbor in candidates[
            sets.reach(1 - radius, pivot, candidates, overlaps)
            & ~is_processed[candidates]
        ]:
            is_processed[neighbor] = True
            delta = sets.overlaps_with_difference(
                neighbor, pivot
            ) - sets.overlaps_with_difference(pivot, neighbor)
            yield neighbor, candidates[
                sets.reach(
                    threshold, neighbor, candidates, overlaps + delta[candidates]
                )
            ]
