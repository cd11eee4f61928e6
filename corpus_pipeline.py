"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All but the last return rows of `documents`, and each
result is written as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.llm.inputs import read_table
from fleetbeat.llm.near_dedup import drop_near_duplicates
from fleetbeat.llm.quality import keep_quality_documents
from fleetbeat.llm.queries import pack_and_index_documents
from fleetbeat.llm.substring_dedup import remove_repeated_passages
from fleetbeat.llm.support.tables import store
from fleetbeat.llm.toxicity import drop_toxic_documents, fit_toxicity
from fleetbeat.plans.tasks import ensure_min_partitions


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null, too short or highly repetitive texts."""
    return keep_quality_documents(ensure_min_partitions(docs))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic.

    If there are no toxic labels, all documents are kept.
    """
    docs = ensure_min_partitions(docs)
    return drop_toxic_documents(
        docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest doc_id per group.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents left without words as a result.

    `n_chars` is recomputed for modified texts. All other rows, including those with null or empty
    text, are unchanged.
    """
    nested_docs = ensure_min_partitions(docs).select(
        F.struct("*").alias("document"), "doc_id", "text"
    )
    is_modified = F.col("removed_words") > 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        updated_doc = updated_doc.withField("n_chars", length)
    deduplicated = remove_repeated_passages(nested_docs).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return deduplicated.select(updated_doc.alias("document")).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and index the location of each segment."""
    return pack_and_index_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
