"""Shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two hash values per pass over
the shingles. They are sampled without replacement, which lowers the estimate's variance.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetbeat.llm.support import arrays
from fleetbeat.llm.support.words import Texts

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    LSH uses enough bands of `band_rows` values that a pair exactly at the threshold is missed with
    probability `miss_probability`. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def permutations(self) -> int:
        band_match_probability = (self.percent / 100) ** self.band_rows
        num_bands = math.log(self.miss_probability) / math.log1p(
            -band_match_probability
        )
        return math.ceil(num_bands / 2) * self.band_rows

    def links(self, total_size, sym_diff_size):
        """Check the Jaccard threshold, given two sets' total size and symmetric difference size."""
        return 100 * (total_size - sym_diff_size) >= self.percent * (
            total_size + sym_diff_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle fingerprints of each ASCII-lowercased text.

        A text with fewer than `shingle_words` words has one shingle, or none if it has no words.
        """
        words = Texts.of(pc.ascii_lower(texts)).words()
        fingerprints = words.fingerprints()
        shingles = arrays.sliding_reduce(fingerprints, self.shingle_words)
        return [
            (
                arrays.sorted_distinct(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                if count >= self.shingle_words
                else arrays.sliding_reduce(fingerprints[start : start + count], count)
                + np.uint64(count)
            )
            for start, count in zip(words.bounds.tolist(), words.counts().tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by the maxima.

        The permutations are x -> a * x + b modulo 2**32, with odd a.
        """
        factors = (
            arrays.random_table(self.permutations, seed=8).astype(np.uint32)[:, None]
            | 1
        )
        shifts = arrays.random_table(self.permutations, seed=9).astype(np.uint32)[
            :, None
        ]
        minima = np.full((len(shingle_sets), len(factors)), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, min_hashes, max_hashes in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = factors * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += shifts
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.hstack([minima, maxima])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature band. No band uses the same permutation twice."""
        bands = signatures.reshape(len(signatures), -1, self.band_rows)
        keys = arrays.random_table(bands.shape[1], seed=10)
        for row in range(self.band_rows):
            keys = arrays.combine(keys, bands[:, :, row])
        return keys.view(np.int64)
