import random

import pytest
from pyspark.sql import functions as F

from fleetbeat.llm import queries
from fleetbeat.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    linking,
    near_duplicate_groups,
)
from fleetbeat.llm.support import tables
from fleetbeat.llm.support.arrays import random_table
from fleetbeat.session import temporary_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.near_duplicate_groups(sample_texts, width=2)
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == expected


def test_large_cluster_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 15_000)
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 0)
    rng = random.Random(8)
    cluster_base = generate_prose(150, seed=1)
    chain_base = generate_prose(300, seed=2)
    texts = [
        replace_words(cluster_base, rng.sample(range(150), rng.randint(2, 4)), f"v{n}")
        for n in range(300)
    ]
    texts += [
        replace_words(chain_base, list(range(0, 30 * step, 6))) for step in range(10)
    ]
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), width=5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 250
    assert (
        collect_sorted(near_duplicate_groups(create_documents_df(spark, texts)))
        == expected
    )


def test_cluster_that_fits_one_tile_is_balanced_across_all_partitions(spark):
    cluster_df = spark.range(2000).selectExpr(
        "0L AS anchor", "id AS node", "id % 2 * id AS component"
    )
    texts_df = cluster_df.selectExpr("node", "100L AS n_shingles", "'' AS text")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        tiles_df = linking._build_tiles(cluster_df, texts_df, tables.store)
        partition_sizes = [
            row_count
            for _, row_count in tiles_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        len(partition_sizes) == 40
        and max(partition_sizes) < 2 * sum(partition_sizes) / 40
    )


def test_edge_case_texts_and_pair_at_exact_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    texts.append(replace_words(EDGE_CASE_TEXTS[-1], [5, 399_999]))
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), width=2)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), Similarity(shingle_words=2)
    )
    assert collect_sorted(groups_df) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    text_a, text_b, text_c = (generate_prose(40, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b),
        (None, text_c),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "key kept count node wanted"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text_c), *sorted([(5, text_a), (5, text_b)]), (7, None)]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    similarity = Similarity()
    shingles = random_table(3000 * 6, seed=1).reshape(3000, 6)
    left_signatures, right_signatures = (
        similarity.signatures(list(subset))
        for subset in (shingles[:, :5], shingles[:, 2:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.9 * 0.25 / left_signatures.shape[1]
