"""Weighted lexicons of terms and stems that predict toxicity, learned from labelled documents."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.support.arrays import combine, logit
from fleetbeat.llm.support.batches import Columns, map_texts
from fleetbeat.llm.support.words import in_word_list
from fleetbeat.llm.toxicity.terms import INSULTS, Terms

NUM_FOLDS = 5
# Prefix length in bytes that each lexicon matches on; stems cover inflected forms.
STEM_BYTES = {"term": None, "long_stem": 6, "short_stem": 4}
# Smoothing pseudocount: each key starts with this many occurrences at the base toxicity rate.
PRIOR_COUNT = 10.0
MIN_TOXIC_COUNT = 2

_TOXIC_COLUMNS = [f"toxic_{fold}" for fold in range(NUM_FOLDS)]
_CLEAN_COLUMNS = [f"clean_{fold}" for fold in range(NUM_FOLDS)]
_COUNT_COLUMNS = _CLEAN_COLUMNS + _TOXIC_COLUMNS


@dataclass(frozen=True)
class Lexicon:
    """Per-key toxicity weights. Row `f` holds out fold `f`, and row `NUM_FOLDS` uses all folds.

    Training documents use out-of-fold weights. Otherwise their rare words would cause target
    leakage, and the trees would rely on the lexicon far more than unseen texts warrant.
    """

    keys: np.ndarray
    weights: np.ndarray

    def weigh(self, keys: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each key's increase in the log-odds of toxicity, or 0 for unknown keys."""
        indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        weights = np.zeros(len(keys))
        weights[matched] = self.weights[folds[matched], indices[matched]]
        return weights


def count_terms(sample: DataFrame) -> DataFrame:
    """Count key occurrences by label and fold in rows of (text, toxic, fold).

    Within a document, a term counts at most once and a stem once per distinct form. Keys with
    fewer than `MIN_TOXIC_COUNT` toxic occurrences are dropped.
    """
    schema = "lexicon string, key long, " + ", ".join(
        f"{name} int" for name in _COUNT_COLUMNS
    )
    return (
        map_texts(sample, _count_slice, schema)
        .groupBy("lexicon", "key")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .where(sum(map(F.col, _TOXIC_COLUMNS)) >= MIN_TOXIC_COUNT)
    )


def build_lexicon(
    counts: DataFrame, name: str, base_rate: float, max_size: int
) -> Lexicon:
    """Build a lexicon of up to `max_size` keys with the highest smoothed toxicity rates."""
    toxic_rate = _smoothed_toxic_rate(
        sum(map(F.col, _TOXIC_COLUMNS)), sum(map(F.col, _CLEAN_COLUMNS)), base_rate
    )
    candidates = counts.where((F.col("lexicon") == name) & (toxic_rate > base_rate))
    top_keys = candidates.orderBy(toxic_rate.desc(), "key").limit(max_size).toArrow()

    def count_out_of_fold(columns: list[str]) -> np.ndarray:
        fold_counts = np.stack([top_keys[column].to_numpy() for column in columns])
        return np.vstack(
            [fold_counts.sum(axis=0) - fold_counts, fold_counts.sum(axis=0)]
        )

    n_toxic = count_out_of_fold(_TOXIC_COLUMNS)
    n_clean = count_out_of_fold(_CLEAN_COLUMNS)
    weights = logit(_smoothed_toxic_rate(n_toxic, n_clean, base_rate)) - logit(
        base_rate
    )
    weights[n_toxic < MIN_TOXIC_COUNT] = 0
    return Lexicon(top_keys["key"].to_numpy().view(np.uint64), weights.clip(min=0))


def _smoothed_toxic_rate(n_toxic, n_clean, base_rate: float):
    return (n_toxic + PRIOR_COUNT * base_rate) / (n_toxic + n_clean + PRIOR_COUNT)


def _count_slice(batch: pa.RecordBatch) -> Columns:
    """Count keys in a batch, skipping toxic documents whose label a known insult explains."""
    terms = Terms.of(batch["text"])
    doc_idx = terms.spans.owners()
    labels = batch["toxic"].to_numpy()
    folds = batch["fold"].to_numpy()
    skip_doc = (labels == 1) & (
        terms.spans.total(in_word_list(terms.fingerprints, INSULTS)) > 0
    )
    term_mask = (
        ~skip_doc[doc_idx]
        & ~pd.Index(combine(terms.fingerprints, doc_idx)).duplicated()
    )
    names, lexicon_keys, counts = [], [], []
    for name, stem_bytes in STEM_BYTES.items():
        codes, unique_keys = pd.factorize(terms.keys(stem_bytes)[term_mask])
        flat_idx = (
            codes * len(_COUNT_COLUMNS)
            + (labels * NUM_FOLDS + folds)[doc_idx[term_mask]]
        )
        names.append(pa.repeat(name, len(unique_keys)))
        lexicon_keys.append(unique_keys.view(np.int64))
        counts.append(
            np.bincount(flat_idx, minlength=len(unique_keys) * len(_COUNT_COLUMNS))
        )
    return {
        "lexicon": pa.concat_arrays(names),
        "key": np.concatenate(lexicon_keys),
        **dict(
            zip(
                _COUNT_COLUMNS,
                np.concatenate(counts).reshape(-1, len(_COUNT_COLUMNS)).T,
            )
        ),
    }
