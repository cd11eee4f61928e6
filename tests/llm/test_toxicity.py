"""Tests for toxicity classification. The insults and labels defined here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from fleetbeat.llm import queries
from fleetbeat.llm.inputs import read_table
from fleetbeat.llm.toxicity import drop_toxic_documents, fit_toxicity, score_toxicity
from fleetbeat.llm.toxicity.boosting import BoostedTrees, Isotonic
from fleetbeat.llm.toxicity.features import text_features
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_prose(30, seed)} grumblewort {generate_prose(20, -seed - 1000)}"


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_prose(51, seed)
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "toxic fold key label"
    )
    return docs_df.union(docs_df.limit(3)), create_df(spark, labels, LABELS_SCHEMA)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_df = queries.document_toxicity(spark, data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf[labelled_pdf.toxic == 1].predicted.mean() > 0.9
    assert labelled_pdf[labelled_pdf.toxic == 0].predicted.mean() < 0.005
    assert labelled_pdf.score.between(0, 1).all()
    assert labelled_pdf.score.mean() == pytest.approx(
        labelled_pdf.toxic.mean(), abs=0.01
    )


def test_learns_new_insult_from_bounded_sample_and_scores_edge_case_rows(
    spark, training
):
    model = fit_toxicity(*training, max_training_rows=200)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (98, generate_toxic_text(999)),
        (98, generate_toxic_text(999)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "toxicity document"
    )
    scores = [
        score
        for _, score in collect_sorted(
            score_toxicity(docs_df, model), "doc_id", "toxicity"
        )
    ]
    assert max(scores[:-2]) < 0.1 and scores[-2] == scores[-1] > 0.9
    assert collect_sorted(drop_toxic_documents(docs_df, model), "toxicity") == [
        ("own",)
    ] * (len(rows) - 2)
    assert model.scores(pa.array([EDGE_CASE_TEXTS[-1]])) < 0.1
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_are_zero_without_positive_labels(training):
    docs_df, labels_df = training
    for training_dfs in (
        (docs_df, labels_df.where("toxic = 0")),
        (docs_df.limit(0), labels_df),
    ):
        assert fit_toxicity(*training_dfs).scores(
            pa.array(["", generate_toxic_text(0)])
        ).tolist() == [0, 0]


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = ["“YOU” are an 1D10T!!", "as for you", "$tupid i d i o t sooo"]
    features = text_features(pa.array(texts), {}, np.zeros(3, int))
    assert (
        features["abusive_terms"].tolist()
        == features["disguised_abuse"].tolist()
        == [1, 0, 1]
    )
    assert features["abuse_near_second_person"].tolist() == [1, 0, 0]
    for name, expected_index in [
        ("shouting", 0),
        ("spelled_out", 2),
        ("stretched_letter", 2),
    ]:
        assert np.flatnonzero(features[f"{name}_rate"]).tolist() == [expected_index]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(4).random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:3000], labels[:3000].astype(float))
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.97


def test_isotonic_calibration_pools_ties_and_adjacent_violators():
    margins = np.array([1.0, 2, 3, 4, 4, 5])
    calibrator = Isotonic.fit(margins, np.array([0, 1, 0, 0, 1, 1]))
    assert calibrator(margins).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 1]
