"""Dense document-level features for the toxicity model's boosted trees."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from fleetbeat.llm.support.arrays import span_mask, reduce_segments
from fleetbeat.llm.support.words import Texts, in_word_list
from fleetbeat.llm.toxicity.lexicons import STEM_BYTES, Lexicon
from fleetbeat.llm.toxicity.terms import INSULTS, SECOND_PERSON, Terms

# A learned term counts as abusive if its weight exceeds this fraction of the lexicon's maximum.
STRONG_TERM_THRESHOLD = 0.6
CONTEXT_WINDOW_TERMS = 4


def text_features(
    strings: pa.Array, lexicons: Mapping[str, Lexicon], folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the features of each text. `folds` selects each text's row of lexicon weights."""
    terms = Terms.of(strings)
    spans = terms.spans
    n_terms = spans.counts().clip(min=1)
    is_abusive = in_word_list(terms.fingerprints, INSULTS)
    features = {"n_terms": n_terms, "insult_density": spans.total(is_abusive) / n_terms}
    term_folds = np.repeat(folds, spans.counts())
    for name, lexicon in lexicons.items():
        weights = lexicon.weigh(terms.keys(STEM_BYTES[name]), term_folds)
        is_strong = weights > STRONG_TERM_THRESHOLD * lexicon.weights.max(initial=0)
        is_abusive = is_abusive | is_strong
        features[f"{name}_peak"] = reduce_segments(weights, spans.bounds, np.maximum)
        features[f"{name}_density"] = spans.total(is_strong) / n_terms
    is_second_person = in_word_list(terms.fingerprints, SECOND_PERSON)
    is_single_letter = spans.ends - spans.starts == 1
    is_spelled_out = (
        is_single_letter & np.roll(is_single_letter, 1) & (spans.positions() > 0)
    )
    return features | {
        "abusive_terms": spans.total(is_abusive),
        "abusive_density": spans.total(is_abusive) / n_terms,
        "second_person_density": spans.total(is_second_person) / n_terms,
        "abuse_near_second_person": spans.total(
            is_abusive & _proximity_mask(terms, is_second_person)
        ),
        "disguised_rate": spans.total(terms.disguised) / n_terms,
        "disguised_abuse": spans.total(is_abusive & terms.disguised),
        "spelled_out_rate": spans.total(is_spelled_out) / n_terms,
        **_character_rates(Texts.of(strings)),
    }


def _proximity_mask(terms: Terms, mask: np.ndarray) -> np.ndarray:
    """Return a mask of the terms within the context window of a selected term in the same text."""
    indices = np.flatnonzero(mask)
    offsets = terms.spans.bounds
    next_text_idx = np.searchsorted(offsets, indices, side="right")
    starts = np.maximum(indices - CONTEXT_WINDOW_TERMS, offsets[next_text_idx - 1])
    ends = np.minimum(indices + CONTEXT_WINDOW_TERMS + 1, offsets[next_text_idx])
    return span_mask(starts, ends, len(mask))


def _character_rates(texts: Texts) -> dict[str, np.ndarray]:
    is_uppercase = texts.among(string.ascii_uppercase)
    is_emphasis = texts.among("!?")
    follows_letter = texts.after(texts.among(string.ascii_letters))
    is_repeated_letter = follows_letter & (texts.data == np.roll(texts.data, 1))
    masks = {
        "capital_rate": is_uppercase,
        "shouting_rate": is_uppercase & texts.after(is_uppercase),
        "punctuation_rate": texts.among(string.punctuation),
        "emphasis_rate": is_emphasis,
        "repeated_emphasis_rate": is_emphasis & texts.after(is_emphasis),
        "stretched_letter_rate": is_repeated_letter & texts.after(is_repeated_letter),
    }
    sizes = np.diff(texts.bounds).clip(min=1)
    return {name: texts.count(mask) / sizes for name, mask in masks.items()}
