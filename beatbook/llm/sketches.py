"""Shingle sets, bottom-k sketches and pairwise Jaccard comparisons within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, comb

import numpy as np

from beatbook.llm.words import Chunk, Words, lengths_to_offsets, concat_ranges

# Posting lists processed per batch when computing intersection sizes, to bound the matrix size.
_POSTING_LIST_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria and sketch settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is at
    least `threshold`. A sketch keeps the `k` smallest hashes of a set. Sketch estimates use a lower cutoff,
    chosen so that the false negative rate for a pair exactly at the threshold is about `miss`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    k: int = 64
    miss: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.k <= 512
            and 0 < self.miss < 1
        ):
            raise ValueError(
                "the threshold and the miss rate must lie between 0 and 1, and k between 1 and 512"
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def least_overlap(self) -> np.ndarray:
        """Minimum intersection size required of two sketches, indexed by the size of their union sketch.

        Below `k`, both sketches are complete sets, so the cutoff is exact. From `k` upward, it is the
        `miss` quantile of the binomial distribution.
        """
        p = self.threshold
        min_overlaps = [ceil(self._ratio * size) for size in range(self.k)]
        for size in range(self.k, 2 * self.k + 1):
            pmf = (
                comb(size, hits) * p**hits * (1 - p) ** (size - hits)
                for hits in range(size + 1)
            )
            min_overlaps.append(sum(cdf <= self.miss for cdf in accumulate(pmf)))
        return np.maximum(min_overlaps, 1)

    def shingle_sets(self, chunk: Chunk) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text. The first `k` values form its sketch."""
        words = Words(chunk.lowered())
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = words.rolling_hashes(
            concat_ranges(words.first[:-1], counts), np.repeat(lengths, counts)
        )
        for values in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            values.sort()
            distinct_mask = np.ones(len(values), bool)
            distinct_mask[1:] = values[1:] != values[:-1]
            yield values[distinct_mask]

    def estimated_alike(
        self,
        left: Sequence[np.ndarray],
        right: Sequence[np.ndarray],
        max_overlap: np.ndarray | float = np.inf,
    ) -> np.ndarray:
        """Return a boolean matrix of pairs whose sketch overlap meets the cutoff and is at most `max_overlap`.

        Both sets are fully known up to the smaller of the two sketch maxima. The values in that range form
        a sketch of the union, and the fraction present in both sets estimates the Jaccard similarity.
        """
        left, right = ([values[: self.k] for values in side] for side in (left, right))
        overlap = _intersection_sizes(left, right)
        union_sizes = (
            self._counts_within(left, right)
            + self._counts_within(right, left).T
            - overlap
        )
        return (overlap >= self.least_overlap[union_sizes]) & (overlap <= max_overlap)

    def truly_alike(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs whose full sets meet the threshold, using exact integer arithmetic."""
        overlap = _intersection_sizes(sets, sets)
        sizes = np.array([len(values) for values in sets])
        return self._ratio.denominator * overlap >= self._ratio.numerator * (
            sizes[:, None] + sizes - overlap
        )

    def _counts_within(
        self, sketches: Sequence[np.ndarray], others: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Count the values of each sketch that fall within the range covered by each sketch in `others`."""
        limits = np.array(
            [
                values[-1] if len(values) == self.k else np.iinfo(np.int64).max
                for values in others
            ]
        )
        return np.array([values.searchsorted(limits, "right") for values in sketches])


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of each (left, right) pair by counting the posting lists that contain both."""
    hashes, list_ids = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    set_ids = np.repeat(
        np.arange(len(left) + len(right)), [len(values) for values in (*left, *right)]
    )
    in_left, in_right = np.zeros((2, len(hashes)), bool)
    in_left[list_ids[set_ids < len(left)]] = in_right[
        list_ids[set_ids >= len(left)]
    ] = True
    in_both = in_left & in_right
    is_shared = in_both[list_ids]
    set_ids = set_ids[is_shared]
    list_ids = (np.cumsum(in_both) - 1)[list_ids[is_shared]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    n_lists = int(in_both.sum())
    for start in range(0, n_lists, _POSTING_LIST_BATCH_SIZE):
        in_batch = (list_ids >= start) & (list_ids < start + _POSTING_LIST_BATCH_SIZE)
        incidence = np.zeros(
            (len(left) + len(right), min(_POSTING_LIST_BATCH_SIZE, n_lists - start)),
            np.float32,
        )
        incidence[set_ids[in_batch], list_ids[in_batch] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap
