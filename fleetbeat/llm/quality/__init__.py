"""Document quality scoring with weak supervision, using a label model to combine rule votes."""

from fleetbeat.llm.quality.rules import DEFAULT_RULES, Rule
from fleetbeat.llm.quality.scoring import keep_quality_documents, score_quality

__all__ = ["DEFAULT_RULES", "Rule", "keep_quality_documents", "score_quality"]
