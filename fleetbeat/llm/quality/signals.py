"""Document-level text statistics used by the quality rules."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetbeat.llm.support.arrays import combine, sliding_reduce
from fleetbeat.llm.support.batches import Columns, sanitize_text, with_text_columns
from fleetbeat.llm.support.words import Spans, Texts, in_word_list

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "markup characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text holds more than once",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines whose last word ends like a sentence",
    "n_stop_words": "common function words",
    "n_echo_words": "words that equal the word before them",
    "n_single_words": "words that the text holds only once",
    "n_letterless_words": "words without a letter",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_digits": "digits 0 to 9",
}

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on with as was are be by this from at or an not have
    le la les de des du un une et en que qui est dans pour sur avec par au pas
    der die das den dem und ist nicht ein eine zu mit von auf für sich im
    el los las y es por con para no se del una al
"""


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a long column for each signal in `SIGNALS`. All signals are 0 for null text."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_text_columns(docs, measure, schema, sanitize_text())


def measure(strings: pa.Array) -> Columns:
    texts = Texts.of(strings)
    words = texts.words()
    fingerprints = words.fingerprints()
    hashes = combine(fingerprints, words.owners())
    repeats_previous = (hashes == np.roll(hashes, 1)) & (words.positions() > 0)
    is_letter = texts.among(string.ascii_letters) | (texts.data >= 0x80)
    return {
        "n_words": words.counts(),
        "word_chars": texts.count(texts.code_points() & ~texts.spaces()),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_repeat_words": words.total(_flag_repeated_ngrams(words, hashes)),
        "n_stop_words": words.total(in_word_list(fingerprints, STOP_WORDS)),
        "n_echo_words": words.total(repeats_previous),
        "n_single_words": words.total(~pd.Index(hashes).duplicated(keep=False)),
        "n_letterless_words": words.total(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_capitals": texts.count(texts.among(string.ascii_uppercase)),
        "n_exclamations": texts.count(texts.among("!")),
        "n_digits": texts.count(texts.among(string.digits)),
        **_line_signals(texts, words),
    }


def _flag_repeated_ngrams(words: Spans, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    repeated_starts = starts[
        pd.Index(sliding_reduce(hashes, REPEAT_WINDOW)[starts]).duplicated(keep=False)
    ]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _line_signals(texts: Texts, words: Spans) -> Columns:
    lines = texts.runs(texts.data != ord("\n"))
    words_before_line_end = np.searchsorted(words.starts, lines.ends)
    has_words = words_before_line_end > np.searchsorted(words.starts, lines.starts)
    is_duplicate = pd.Index(combine(lines.fingerprints(), lines.owners())).duplicated()
    ends_sentence = has_words.copy()
    ends_sentence[has_words] = np.isin(
        texts.data[words.ends[words_before_line_end[has_words] - 1] - 1], list(b'.?"')
    )
    return {
        "n_lines": lines.total(has_words),
        "n_dup_lines": lines.total(has_words & is_duplicate),
        "n_ended_lines": lines.total(ends_sentence),
    }
