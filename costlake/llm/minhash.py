"""Shingling, MinHash signatures and BayesLSH sequential candidate pruning (Satuluri and Parthasarathy, 2012).

A shingle is represented by a 64-bit hash of its words.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from costlake.llm.tasks import split_ranges_by_size, expand_ranges

SIGNATURE_TYPE = np.dtype("<u2")
_CACHED_SHINGLES = 2**15


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words
    per shingle) is at least ``threshold``. The combined false negative rate of banding and pruning is at most
    ``miss_probability`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 2e-6
    hashes: int = 256
    batch: int = 32

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self._bands_of(1) > self.hashes:
            raise ValueError(
                "The threshold must lie between 0 and 1, and a low one needs more hashes."
            )

    @cached_property
    def band_width(self) -> int:
        """The maximum number of hashes per band that ``miss_probability`` allows, which minimizes false positives."""
        width = 1
        while self._bands_of(width + 1) * (width + 1) <= self.hashes:
            width += 1
        return width

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return self._bands_of(self.band_width)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to remain a candidate after each batch, keyed by hashes compared.

        With a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior, whose mass
        above the threshold equals a binomial sum. A pair is pruned once that mass falls below a bound. In each batch,
        a true pair is pruned with probability at most bound / (1 - threshold), and the bound is scaled accordingly.
        """
        sample_sizes = range(self.batch, self.hashes + 1, self.batch)
        t = self.threshold

        def get_min_matches(n: int) -> int:
            bound = self.miss_probability / 2 * (1 - t) / len(sample_sizes)
            log_hit, log_miss = math.log(t), math.log1p(-t)
            log_pmf = (
                math.log(math.comb(n + 1, m)) + m * log_hit + (n + 1 - m) * log_miss
                for m in range(n + 1)
            )
            return next(
                m
                for m, mass in enumerate(accumulate(map(math.exp, log_pmf)))
                if mass >= bound
            )

        return {n: get_min_matches(n) for n in sample_sizes}

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted distinct shingles of each text after ASCII lowercasing.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        word_hashes, counts = _hash_words(texts)
        width = self.shingle_words
        # Zero-pad each text so that shingles never cross into the next one and a short text still fills one shingle.
        starts = np.cumsum(counts + width) - (counts + width)
        padded = np.zeros(counts.sum() + width * (len(counts) + 1), np.uint64)
        padded[expand_ranges(starts, counts)] = word_hashes
        shingles = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingles = _mix_hashes(shingles + padded[offset : offset + len(shingles)])
        sizes = np.maximum(counts - width + 1, counts > 0)
        return [
            _sorted_unique(shingles[start : start + size])
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with the low 16 bits of each hash function's minimum, or zeros for an empty set."""
        signatures = np.zeros((len(shingle_sets), self.hashes), SIGNATURE_TYPE)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        for start, stop in split_ranges_by_size(sizes[non_empty], _CACHED_SHINGLES):
            rows = non_empty[start:stop]
            values = np.concatenate([shingle_sets[row] for row in rows]).astype(
                np.uint32
            )
            offsets = np.cumsum(sizes[rows]) - sizes[rows]
            signatures[rows] = np.array(
                [
                    np.minimum.reduceat(values * factor, offsets)
                    for factor in self._factors
                ]
            ).T
        return signatures

    def first_meet_in(
        self, band: np.ndarray, left: np.ndarray, right: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs of ``band_keys`` columns that do not collide in any band before ``band``."""
        candidates = np.arange(len(left))
        for i in range(band.max(initial=0)):
            candidates = candidates[
                (keys[i][left[candidates]] != keys[i][right[candidates]])
                | (band[candidates] <= i)
            ]
        return candidates

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, returning an array of shape (band, signature)."""
        banded = signatures[:, : self.bands * self.band_width].reshape(
            len(signatures), self.bands, self.band_width
        )
        keys = np.zeros((self.bands, len(signatures)), np.uint64)
        for values in banded.T:
            keys = _mix_hashes(keys + values)
        return keys

    def plausible(
        self, left: np.ndarray, right: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature pairs that pass every pruning batch. Pruned pairs skip later batches."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.least_matches.items():
            batch = signatures[:, num_compared - self.batch : num_compared]
            matches = matches + (
                batch[left[candidates]] == batch[right[candidates]]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def confirm(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return whether each candidate's exact Jaccard similarity to ``shingles`` meets the threshold.

        All sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidates])
        probes = np.concatenate(candidates)
        is_match = (
            shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
        )
        intersection = np.add.reduceat(
            is_match, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return intersection * self._ratio.denominator >= self._ratio.numerator * (
            sizes + len(shingles) - intersection
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _factors(self) -> np.ndarray:
        """One multiplier per hash function. Each is odd, so multiplying by it permutes the 32-bit integers."""
        return np.array(
            [
                xxhash.xxh32_intdigest(b"minhash", seed) | 1
                for seed in range(self.hashes)
            ],
            np.uint32,
        )

    def _bands_of(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-(self.threshold**width))
        )


def _hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    values = values * golden_ratio
    return values ^ (values >> np.uint64(32))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
