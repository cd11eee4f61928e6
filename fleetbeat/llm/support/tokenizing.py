"""Batch tokenization of Arrow string arrays with a `tokenizers` vocabulary."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetbeat.llm.support.arrays import sizes_to_offsets
from fleetbeat.llm.support.word_cache import WordCache
from fleetbeat.llm.support.words import Texts

_WORDS_PER_CALL = 1024
_PROBE_TEXT = " It's  one,\ttwo\r\n\nand 3 4\x0b(five)\x0c! "


class BatchTokenizer:
    """Produces the same token ids as `tokenizers`, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, texts are encoded word by word, and
    only cache misses are passed to the underlying tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        cacheable = self._encode_words(_PROBE_TEXT.split())[0] == self._encode_text(
            _PROBE_TEXT
        )
        self._cache = WordCache(self._encode_words) if cacheable else None

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text into them."""
        if self._cache:
            return self._cache.ids(Texts.of(strings).words())
        encoded = [self._encode_text(text) for text in strings.to_pylist()]
        return np.fromiter(chain(*encoded), np.int32), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            ).tolist()
        return ids, sizes
