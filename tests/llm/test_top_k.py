import math
import random

from fleetbeat.llm import queries
from fleetbeat.llm.inputs import read_table
from fleetbeat.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted

DENSE_SCHEMA = "vec_id long, embedding array<float>"
SPARSE_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def brute_force_top_k(
    query_vectors: dict[int, dict], vectors: dict[int, dict], k: int = 5
) -> list[tuple]:
    hits = []
    for query_id, query in sorted(query_vectors.items()):
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return hits


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    rows = collect_sorted(
        read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = {
        vec_id: {t: math.floor(256 * x) for t, x in enumerate(vector)}
        for vec_id, vector in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert collect_sorted(
        queries.embedding_neighbours(spark, sample_dir)
    ) == brute_force_top_k(query_vectors, vectors)


def test_sparse_vectors_with_ties_across_shards_and_blocks(spark):
    rng = random.Random(6)
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in [0, *rng.sample(range(1, 80), vec_id % 4)]
        }
        for vec_id in range(-100, 200)
    }
    vectors_df = create_df(
        spark,
        [(vec_id, list(v), list(v.values())) for vec_id, v in vectors.items()],
        SPARSE_SCHEMA,
    )
    result_df = top_k_inner_products(vectors_df, vectors_df, k=7, block_values=300)
    assert collect_sorted(result_df) == brute_force_top_k(vectors, vectors, k=7)


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, []),
        (2, [-1.0]),
        (3, [1e30, 0, 5]),
    ]
    rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_df(spark, rows, DENSE_SCHEMA), "dense terms weights"
        )
    )
    queries_df = with_conflicting_columns(
        vectors_df.filter("vec_id = 0"), "shard block score"
    )
    actual = collect_sorted(top_k_inner_products(queries_df, vectors_df))
    assert actual == [(0, 1, 3, 2**63 - 1), (0, 2, 1, 0), (0, 3, 2, -65536)]
    assert top_k_inner_products(queries_df, vectors_df.limit(0)).isEmpty()
    assert top_k_inner_products(queries_df.limit(0), vectors_df).isEmpty()
