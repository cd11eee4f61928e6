"""Queries with a (spark, data_dir) signature that run each corpus operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.llm import extraction, lm_scoring, packing, quality, top_k, toxicity
from fleetbeat.llm.chat_audit import compute_conversation_digests
from fleetbeat.llm.chat_format import format_conversations
from fleetbeat.llm.inputs import read_table, tokenizer_file
from fleetbeat.llm.near_dedup import Similarity, near_duplicate_groups
from fleetbeat.llm.sentence_pieces import encode_texts
from fleetbeat.llm.substring_dedup import remove_repeated_passages
from fleetbeat.plans.tasks import ensure_min_partitions

CHAT_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
QUERY_SAMPLE_INTERVAL = 50


def format_and_audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training and compute audit digests from the output."""
    vocabulary = tokenizer_file(CHAT_VOCABULARY)
    return compute_conversation_digests(
        format_conversations(turns, vocabulary), vocabulary
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter flags and quality score."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(_read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of five label folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    labelled_pages = (
        extraction.landmark_labelled_pages(pages) + extraction.starter_pages()
    )
    extracted = extraction.extract_main_text(
        pages, extraction.fit_content_model(labelled_pages)
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    return encode_texts(docs, tokenizer_file(PIECE_MODEL), decode_again=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), Similarity(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words, keeping the first occurrence."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-probability with an n-gram model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=7)
    model = lm_scoring.fit_ngram_model(docs.filter(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each piece."""
    return pack_and_index_documents(read_table(spark, data_dir, "documents"))


def pack_and_index_documents(docs: DataFrame) -> DataFrame:
    """Pack documents and return an index of their pieces with checksums of the packed token ids."""
    sequences = packing.pack_documents(
        docs, tokenizer_file(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.build_piece_index(sequences).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        "ids_crc32",
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the CRC-32 of doc_id as a string. A null doc_id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
