"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def windows(sequence: list, width: int) -> list[tuple]:
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def compute_base_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicate_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept), using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
                min_label, max_label = sorted((components[id_a], components[id_b]))
                components |= {
                    doc_id: min_label
                    for doc_id, label in components.items()
                    if label == max_label
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def remove_repeated_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    """Return each text's words, dropping those in any repeat of an n-gram seen earlier."""
    seen_hashes, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start, ngram_hash in enumerate(map(hash, windows(tokens, width))):
            if ngram_hash in seen_hashes:
                removed_positions.update(range(start, start + width))
            seen_hashes.add(ngram_hash)
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated


def compute_laplace_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return (n_tokens, n_known, base_score) per text, under a Laplace-smoothed unigram model."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*tokenize_lowercase(text), None]] for text in texts
    ]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 1) / denominator) for c in token_counts),
        )
        for token_counts in counts_per_text
    ]
