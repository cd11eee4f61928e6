"""Vectorized word splitting that uses byte spans to avoid a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetbeat.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_segment_ids,
    reduce_segments,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes with per-text offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array, treating nulls as empty strings."""
        binary = strings.fill_null("").cast(pa.large_binary())
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def spaces(self) -> np.ndarray:
        """Return a mask of ASCII whitespace: space, and tab through carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def code_points(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return reduce_segments(mask, self.bounds)

    def after(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that directly follow a selected byte in the same text."""
        shifted = np.concatenate([[False], mask])
        shifted[self.bounds] = False
        return shifted[:-1]

    def before(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that directly precede a selected byte in the same text."""
        shifted = np.concatenate([mask, [False]])
        shifted[self.bounds] = False
        return shifted[1:]

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by `mask` within each text."""
        starts = np.flatnonzero(mask & ~self.after(mask))
        ends = np.flatnonzero(mask & ~self.before(mask)) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def cut(self, mask: np.ndarray) -> "Spans":
        """Split the texts before every byte selected by `mask`."""
        split_mask = np.concatenate([mask, [True]])
        split_mask[self.bounds] = True
        offsets = np.flatnonzero(split_mask)
        return Spans(
            self.data, offsets[:-1], offsets[1:], np.searchsorted(offsets, self.bounds)
        )

    def words(self) -> "Spans":
        return self.runs(~self.spaces())


@dataclass(frozen=True)
class Spans:
    """Byte spans in text order. Text `i` has the spans at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return offsets_to_segment_ids(self.bounds)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each span within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` spans within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(width, len(self) + width) <= text_ends)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values for each text."""
        return reduce_segments(values, self.bounds)

    def strings(self, indices: np.ndarray) -> list[str]:
        return [content.decode() for content in self._contents(indices)]

    def fingerprints(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each span, or its first `max_bytes`, to 64 bits. Colliding spans count as equal."""
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")

        hashes = mix64(
            sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ read_block(self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ read_block(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(c[:max_bytes]) for c in self._contents(pending)
        ]
        return hashes

    def _contents(self, indices: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        byte_ranges = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end] for start, end in byte_ranges]


def in_word_list(fingerprints: np.ndarray, word_list: str) -> np.ndarray:
    """Return a mask of the fingerprints that match a word in the space-separated `word_list`."""
    word_hashes = Texts.of(pa.array([word_list])).words().fingerprints()
    return pc.is_in(fingerprints, pa.array(word_hashes)).to_numpy(zero_copy_only=False)
