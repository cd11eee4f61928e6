"""Document quality scoring and filtering based on label model posteriors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.quality.label_model import fit_label_model
from fleetbeat.llm.quality.rules import DEFAULT_RULES, Rule
from fleetbeat.llm.quality.signals import with_signals
from fleetbeat.llm.support.batches import filter_by
from fleetbeat.llm.support.tables import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, signals, `votes`, `quality`, `base_failed` and `kept` for each document.

    `quality` is the posterior from an unsupervised label model fitted to all documents.
    `base_failed` flags texts with fewer than 50 words, or over half their words in repeated
    n-grams. `kept` is true if a text passes these base checks and `quality` is at least `threshold`.

    Null and empty texts have no words, so they fail the base checks. Texts are never truncated.
    Null doc_ids are preserved, and duplicate rows each contribute to the fit and the output.
    Other columns are ignored, and empty input produces an empty result.
    """
    signals = store(with_signals(docs.select("doc_id", "text")).drop("text"))
    return _score_quality(signals, rules, threshold)


def keep_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return rows that pass `score_quality`, unchanged. Texts are read twice but never shuffled."""
    return filter_by(
        docs,
        lambda df: _score_quality(with_signals(df), rules, threshold),
        F.col("kept"),
    )


def _score_quality(
    signals: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    votes = [rule.vote() for rule in rules]
    model = fit_label_model(signals, votes)
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        signals.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
        .withColumn("votes", F.array(*votes))
        .withColumn("quality", model.probability(F.col("votes")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
