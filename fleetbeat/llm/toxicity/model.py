"""Toxicity model training and document scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.support.arrays import to_list_array
from fleetbeat.llm.support.batches import (
    Columns,
    filter_by,
    map_texts,
    sanitize_text,
    with_text_columns,
)
from fleetbeat.llm.support.tables import (
    Materializer,
    join_on_document_key,
    broadcast_if_small,
    document_key,
    hash_sample,
    working_tables,
)
from fleetbeat.llm.toxicity.boosting import BoostedTrees, Isotonic
from fleetbeat.llm.toxicity.features import text_features
from fleetbeat.llm.toxicity.lexicons import (
    NUM_FOLDS,
    STEM_BYTES,
    Lexicon,
    count_terms,
    build_lexicon,
)


@dataclass(frozen=True)
class ToxicityModel:
    """One ensemble per fold, with the mean margin calibrated on out-of-fold predictions."""

    lexicons: Mapping[str, Lexicon]
    ensembles: tuple[BoostedTrees, ...]
    calibration: Isotonic

    def scores(self, strings: pa.Array) -> np.ndarray:
        rows = _build_feature_matrix(
            strings, self.lexicons, np.full(len(strings), NUM_FOLDS)
        )
        return self.calibration(
            np.mean([trees.margins(rows) for trees in self.ensembles], axis=0)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    lexicon_size: int = 5_000,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `labels` (doc_id, toxic), using only their text.

    Labelled documents are hash-sampled down to at most `max_training_rows`. Spark counts their
    terms and computes their features; the trees are fitted to the collected feature rows.

    Labels with a null id or value are ignored, rows are deduplicated, and a document with
    conflicting labels is treated as toxic. With no toxic labels, the model scores every text 0.
    """
    with working_tables(docs.sparkSession) as materialize:
        sample = materialize(
            _sample_training_data(docs, labels, max_training_rows, materialize)
        )
        toxic, total = sample.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
        counts = materialize(count_terms(sample))
        base_rate = (toxic + 1) / (total + 2)
        lexicons = {
            name: build_lexicon(counts, name, base_rate, lexicon_size)
            for name in STEM_BYTES
        }
        rows, toxic, folds = _collect_features(sample, lexicons)
    ensembles = []
    out_of_fold_margins = np.zeros(len(rows))
    for fold in range(NUM_FOLDS):
        ensembles.append(BoostedTrees.fit(rows[folds != fold], toxic[folds != fold]))
        out_of_fold_margins[folds == fold] = ensembles[-1].margins(rows[folds == fold])
    return ToxicityModel(
        lexicons, tuple(ensembles), Isotonic.fit(out_of_fold_margins, toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, the calibrated probability that a row's whole text is toxic.

    Rows are scored independently, including duplicates. Null text is treated as empty.
    """
    return with_text_columns(
        docs,
        lambda texts: {"toxicity": model.scores(texts)},
        "toxicity double",
        sanitize_text(),
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, unchanged."""
    return filter_by(
        docs, lambda df: score_toxicity(df, model), F.col("toxicity") < threshold
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, materialize: Materializer
) -> DataFrame:
    """Sample labelled documents by key first, so that only the sampled texts are shuffled."""
    docs = docs.select("doc_id", "text")
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    keys = docs.select("doc_id", document_key().alias("key")).distinct()
    labelled_keys = materialize(keys.join(doc_labels, "doc_id").drop("doc_id"))
    sampled_keys = broadcast_if_small(
        materialize(hash_sample(labelled_keys, "key", max_rows))
    )
    # Assign folds by text hash so that duplicate documents can't leak across folds.
    fold = F.pmod("label.key.text_hash", F.lit(NUM_FOLDS)).alias("fold")
    sample = join_on_document_key(docs, sampled_keys, "label", "inner")
    return sample.select("label.*", sanitize_text().alias("text"), fold).dropDuplicates(
        ["key"]
    )


def _collect_features(
    sample: DataFrame, lexicons: Mapping[str, Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect feature rows, labels and folds, sorted so that partitioning can't affect order."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        folds = batch["fold"].to_numpy()
        features = _build_feature_matrix(batch["text"], lexicons, folds)
        rows = np.column_stack([features, batch["toxic"].to_numpy(), folds])
        return {
            "row": to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        }

    collected = (
        map_texts(sample, featurize, "row array<double>")
        .toArrow()["row"]
        .combine_chunks()
    )
    n_features = _build_feature_matrix(
        pa.array([""]), lexicons, np.array([NUM_FOLDS])
    ).size
    rows = collected.flatten().to_numpy().reshape(-1, n_features + 2)
    rows = rows[np.lexsort(rows.T)]
    return rows[:, :-2], rows[:, -2], rows[:, -1]


def _build_feature_matrix(
    strings: pa.Array, lexicons: Mapping[str, Lexicon], folds: np.ndarray
) -> np.ndarray:
    return np.column_stack(list(text_features(strings, lexicons, folds).values()))
