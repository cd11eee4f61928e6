"""Toxicity scoring with boosted trees over dense text features and isotonic calibration."""

from fleetbeat.llm.toxicity.model import (
    ToxicityModel,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)

__all__ = ["ToxicityModel", "drop_toxic_documents", "fit_toxicity", "score_toxicity"]
