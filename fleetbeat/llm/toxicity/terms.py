"""Term extraction: lowercased runs of letters, with obfuscated (leetspeak) spellings normalized."""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetbeat.llm.support.words import Spans, Texts

# Leetspeak characters and the letters they replace. An asterisk can mask any letter, so it is kept.
DISGUISES = "013457@$!*"
DISGUISED_LETTERS = "oieastasi*"

# Common English insults and profanity. Terms in other languages are learned from labels.
INSULTS = """
    asshole bastard bitch bullshit clown cretin crap degenerate disgusting dumb dumbass fool freak
    fuck fucking garbage idiot idiotic idiots imbecile jerk liar loser losers moron morons pathetic
    prick scum scumbag shit slut stupid trash ugly useless vermin whore worthless
"""

# Second-person pronouns in English, French, German and Spanish, one language per line.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    tu toi ton ta tes vous votre vos
    du dich dir dein deine euch euer
    tú ti tus usted ustedes vosotros
"""


@dataclass(frozen=True)
class Terms:
    spans: Spans
    fingerprints: np.ndarray
    disguised: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Terms":
        """Extract terms. Up to two leetspeak characters right before a letter count as letters."""
        texts = Texts.of(pc.utf8_lower(strings))
        is_letter = _letter_mask(texts)
        is_leet_candidate = texts.among(DISGUISES)
        is_leet = is_leet_candidate & texts.before(is_letter)
        is_leet |= is_leet_candidate & texts.before(is_leet)
        translation_table = bytes.maketrans(
            DISGUISES.encode(), DISGUISED_LETTERS.encode()
        )
        normalized = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        spans = replace(texts.runs(is_letter | is_leet), data=normalized)
        is_obfuscated = np.zeros(len(spans), bool)
        is_obfuscated[
            np.searchsorted(spans.ends, np.flatnonzero(is_leet), side="right")
        ] = True
        return cls(spans, spans.fingerprints(), is_obfuscated)

    def keys(self, stem_bytes: int | None) -> np.ndarray:
        """Return the fingerprint of each term's `stem_bytes` prefix, or the whole term if None."""
        return self.spans.fingerprints(stem_bytes) if stem_bytes else self.fingerprints


def _letter_mask(texts: Texts) -> np.ndarray:
    """Select a-z and non-ASCII bytes, except punctuation and symbols (U+0080-00BF, U+2000-2FFF)."""
    two_bytes_left = texts.data == 0xC2
    three_bytes_left = texts.data == 0xE2
    two_bytes_left |= texts.after(three_bytes_left)
    is_punctuation = three_bytes_left | two_bytes_left | texts.after(two_bytes_left)
    return texts.among(string.ascii_lowercase) | (
        (texts.data >= 0x80) & ~is_punctuation
    )
