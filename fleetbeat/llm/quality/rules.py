"""Quality rules: labelling functions that vote `GOOD`, `BAD` or `ABSTAIN` on each document."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio of two signal columns, `count` / `per`.

    Votes `BAD` if the ratio is below `low` or above `high`, and `GOOD` if it is at least
    `good_from`. Abstains otherwise, or when the denominator is below `min_evidence`.
    """

    name: str
    count: str
    per: str
    low: float = 0.0
    high: float = math.inf
    good_from: float = math.inf
    min_evidence: int = 1

    def vote(self) -> Column:
        ratio = F.when(
            F.col(self.per) >= self.min_evidence, F.try_divide(self.count, self.per)
        )
        return (
            F.when((ratio < self.low) | (ratio > self.high), BAD)
            .when(ratio >= self.good_from, GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule(
        "function_words",
        "n_stop_words",
        "n_words",
        low=0.03,
        good_from=0.12,
        min_evidence=30,
    ),
    Rule("sentence_ends", "n_ended_lines", "n_lines", low=0.3, good_from=0.9),
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.15),
    Rule("symbol_share", "n_symbols", "word_chars", high=0.05),
    Rule("letterless_words", "n_letterless_words", "n_words", high=0.2),
    Rule("digit_share", "n_digits", "word_chars", high=0.3),
    Rule("capital_share", "n_capitals", "word_chars", high=0.3),
    Rule("exclamations", "n_exclamations", "n_words", high=0.2),
    Rule("echoed_words", "n_echo_words", "n_words", high=0.15),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("varied_words", "n_single_words", "n_words", low=0.1),
)
