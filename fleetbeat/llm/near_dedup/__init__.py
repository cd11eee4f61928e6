"""Near-duplicate detection using min-max hashing, verified against full shingle sets."""

from fleetbeat.llm.near_dedup.grouping import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetbeat.llm.near_dedup.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
