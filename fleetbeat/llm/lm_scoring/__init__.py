"""N-gram language model scoring backed by a log-frequency Bloom filter."""

from fleetbeat.llm.lm_scoring.counting import NgramModel, fit_ngram_model
from fleetbeat.llm.lm_scoring.scoring import score_texts

__all__ = ["NgramModel", "fit_ngram_model", "score_texts"]
