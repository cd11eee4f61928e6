"""A cache of token ids per word, so that each word is tokenized roughly once."""

from collections.abc import Callable, Sequence

import numpy as np

from fleetbeat.llm.support.arrays import sizes_to_offsets, concat_ranges
from fleetbeat.llm.support.words import Spans

WordEncoder = Callable[[list[str]], tuple[Sequence[int], Sequence[int]]]


class WordCache:
    """A direct-mapped cache for `encode`, which returns flat token ids and per-word token counts.

    The cache is cleared once it exceeds `max_ids` ids, so it stays near 100 MB on any corpus.
    """

    def __init__(
        self, encode: WordEncoder, slots: int = 1 << 23, max_ids: int = 8_000_000
    ):
        self._encode = encode
        self._max_ids = max_ids
        self._entry_of_slot = np.zeros(slots, np.int32)
        self._clear()

    def ids(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the offsets of each text into them."""
        if len(self._ids) > self._max_ids:
            self._clear()
        keys = words.fingerprints()
        entries = self._entry_of_slot[self._slots(keys)].astype(np.int64)
        misses = np.flatnonzero(self._keys[entries] != keys)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._add(new_keys, words.strings(misses[first_idx]))[inverse]
        starts = self._bounds[entries]
        sizes = self._bounds[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    def _add(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        ids, sizes = self._encode(words)
        entries = len(self._keys) + np.arange(len(keys))
        self._entry_of_slot[self._slots(keys)] = entries
        self._keys = np.concatenate([self._keys, keys])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + sizes_to_offsets(sizes)[1:]]
        )
        self._ids = np.concatenate([self._ids, np.asarray(ids, np.int32)])
        return entries

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self._entry_of_slot))).view(np.int64)

    def _clear(self) -> None:
        """Reset to the sentinel entry 0 (the empty word), which unused slots point to."""
        self._entry_of_slot[:] = 0
        self._keys = np.zeros(1, np.uint64)
        self._bounds = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.int32)
