"""Weighted shingles, their ProbMinHash signatures (Ertl, 2020) and their exact similarity.

The similarity is the probability Jaccard (Moulton and Jiang, 2018): the sum, over the shingles `i`
that two texts share, of `1 / sum_j max(x_j / x_i, y_j / y_i)`. It is the collision probability of
a signature slot, and equals the ordinary Jaccard similarity if neither text repeats a shingle.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from lotlake.llm.batches import spans
from lotlake.llm.hashing import GOLDEN_GAMMA, mix, hash_rows, hash_words

# How many of an arrival's 64 random bits select its slot; the rest determine its time.
_SLOT_BITS = 24
_ROUNDING_TOLERANCE = 1e-9


class Shingles:
    """The distinct word shingles of each text in a batch, weighted by relative frequency.

    A text shorter than `shingle_size` words, even an empty one, yields a single shingle. Text `n`
    occupies the `sizes[n]` entries of `hashes` and `weights` that begin at `starts[n]`.
    """

    def __init__(self, texts: Sequence[bytes], shingle_size: int) -> None:
        word_hashes, word_counts = hash_words(texts)
        lengths = np.maximum(word_counts, shingle_size)
        word_offsets = np.cumsum(lengths) - lengths
        num_windows = lengths - shingle_size + 1
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[spans(word_offsets, word_counts)] = word_hashes
        num_starts = len(padded) - shingle_size + 1
        shingles = hash_rows(
            (padded[i : i + num_starts] for i in range(shingle_size)), num_starts
        )
        shingles = shingles[spans(word_offsets, num_windows)]

        shingle_offsets = np.cumsum(num_windows) - num_windows
        for start, size in zip(shingle_offsets.tolist(), num_windows.tolist()):
            shingles[start : start + size].sort()
        is_run_start = shingles != np.roll(shingles, 1)
        is_run_start[shingle_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        self.hashes = shingles[run_starts]
        self.starts = np.searchsorted(run_starts, shingle_offsets)
        self.sizes = np.diff(self.starts, append=len(run_starts))
        self.weights = np.diff(run_starts, append=len(shingles)) / np.repeat(
            num_windows, self.sizes
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return each text's signature: the hash of the earliest-arriving shingle in each slot.

        Each shingle is a Poisson process with its weight as the rate and its hash as the seed.
        Each arrival is assigned a random slot. A process stops once it can no longer lower the
        minimum time of any slot of its text, which for most shingles is after one arrival.
        """
        num_texts = len(self.sizes)
        min_times = np.full(num_texts * num_slots, np.inf)
        signatures = np.zeros(num_texts * num_slots, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_indices = np.repeat(np.arange(num_texts), self.sizes)
        last_times, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            arrivals = np.arange(
                num_drawn + 1, num_drawn + num_drawn // 3 + 2, dtype=np.uint64
            )
            random_bits = mix(hashes + (arrivals * GOLDEN_GAMMA)[:, None])
            uniform = ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (
                64 - _SLOT_BITS
            )
            times = last_times - np.tri(len(arrivals)) @ np.log(uniform) / rates
            slot = (random_bits & (2**_SLOT_BITS - 1)) * num_slots >> _SLOT_BITS
            flat_slots = (text_indices * num_slots + slot.view(np.int64)).ravel()
            flat_times = times.ravel()
            np.minimum.at(min_times, flat_slots, flat_times)
            min_indices = np.flatnonzero(min_times[flat_slots] == flat_times)
            signatures[flat_slots[min_indices]] = hashes[min_indices % len(hashes)]

            active = np.flatnonzero(
                times[-1]
                < min_times.reshape(num_texts, num_slots).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_indices = text_indices[active]
            last_times = times[-1, active]
            num_drawn = num_drawn + len(arrivals)
        return signatures.reshape(num_texts, num_slots)

    def possibly_similar(
        self, index: int, candidates: np.ndarray, threshold: float
    ) -> Iterator[int]:
        """Return candidates whose upper bound on similarity to text `index` meets the threshold.

        The bound takes each maximum over all shared shingles at once instead of one by one.
        """
        codes, dense_weights = self._numbered
        query_entries = self._entries(index)
        sizes = self.sizes[candidates]
        candidate_entries = spans(self.starts[candidates], sizes)
        starts = np.cumsum(sizes) - sizes
        dense_weights[codes[query_entries]] = self.weights[query_entries]
        x = dense_weights[codes[candidate_entries]]
        y = self.weights[candidate_entries]
        dense_weights[codes[query_entries]] = 0
        x_unshared, y_unshared = (
            np.repeat(1 - np.add.reduceat(shared, starts), sizes)
            for shared in (x, y * (x > 0))
        )
        bounds = np.add.reduceat(
            x * y / np.maximum(y + y_unshared * x, x + x_unshared * y), starts
        )
        return iter(candidates[bounds >= threshold - _ROUNDING_TOLERANCE].tolist())

    def are_similar(self, index: int, other_index: int, threshold: float) -> bool:
        """Return whether the exact similarity of two texts meets the threshold."""
        return self.similarity(index, other_index) >= threshold - _ROUNDING_TOLERANCE

    def similarity(self, index: int, other_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        After sorting by `x / y`, the maximum comes from `y` for earlier shingles and from `x` for
        the rest.
        """
        x_entries = self._entries(index)
        y_entries = self._entries(other_index)
        _, x_indices, y_indices = np.intersect1d(
            self.hashes[x_entries],
            self.hashes[y_entries],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[x_entries][x_indices]
        y = self.weights[y_entries][y_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_mass = 1 - (np.cumsum(x) - x)
        y_mass = 1 - y.sum() + (np.cumsum(y) - y)
        return float((1 / (x_mass / x + y_mass / y)).sum())

    def _entries(self, index: int) -> slice:
        return slice(self.starts[index], self.starts[index] + self.sizes[index])

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Each entry's index into the distinct shingles, and a zeroed buffer for their weights."""
        unique_hashes, codes = np.unique(self.hashes, return_inverse=True)
        return codes, np.zeros(len(unique_hashes))
