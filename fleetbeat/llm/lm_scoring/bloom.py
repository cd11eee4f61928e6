"""A Bloom filter that stores quantised counts (Talbot and Osborne, 2007).

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes
successive levels until the first miss. Most n-grams are rare, so they need only one entry.
False positives can only overestimate a count, and each further doubling requires another one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetbeat.llm.support.arrays import mix64, random_table

# Together these give a false positive rate of about 1%.
BITS_PER_ENTRY = 10
NUM_HASHES = 5
NUM_LEVELS = 63
EMPTY_BLOCK = bytes(8)

_LEVEL_SALTS = random_table(NUM_LEVELS, seed=11)
# Small enough for the working arrays to fit in the CPU cache.
_KEYS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Independently built blocks queried as one filter. Block `i` starts at byte `bounds[i]`."""

    bits: np.ndarray
    bounds: np.ndarray

    def counts(self, block_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level's range, or 0 if it is absent."""
        estimates = np.zeros(len(keys))
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            active_idx = np.arange(start, min(start + _KEYS_PER_BATCH, len(keys)))
            for level in range(NUM_LEVELS):
                active_idx = active_idx[
                    self._holds(block_ids[active_idx], keys[active_idx], level)
                ]
                if not len(active_idx):
                    break
                estimates[active_idx] = (3 * 2**level - 1) / 2
        return estimates

    def _holds(self, block_ids: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
        starts = self.bounds[block_ids]
        is_present = np.ones(len(keys), np.uint8)
        for byte_idx, bit_idx in _bit_positions(
            keys, level, self.bounds[block_ids + 1] - starts
        ):
            is_present &= self.bits.take(starts + byte_idx) >> bit_idx
        return is_present.view(bool)


def build_block(keys: np.ndarray, counts: np.ndarray) -> bytes:
    levels = np.frexp(counts)[1]
    bitmap = np.zeros(
        (len(EMPTY_BLOCK) + int(levels.sum()) * BITS_PER_ENTRY // 8, 8), bool
    )
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for byte_idx, bit_idx in _bit_positions(keys, level, len(bitmap)):
            bitmap[byte_idx, bit_idx] = True
    return np.packbits(bitmap.ravel(), bitorder="little").tobytes()


def _bit_positions(
    keys: np.ndarray, level: int, block_bytes: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield byte and bit indices per hash, using double hashing with a 32-bit start and step."""
    hashes = mix64(keys ^ _LEVEL_SALTS[level])
    probe = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32)
    for _ in range(NUM_HASHES):
        yield probe.astype(np.int64) * block_bytes >> 32, probe.astype(np.uint8) & 7
        probe += step
