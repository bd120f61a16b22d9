"""Tests for exact and approximate vector search against brute-force results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pedalcast.llm import statements, tiles
from pedalcast.llm.bit_codes import (
    CodeIndex,
    Quantizer,
    build_index,
    rerank,
    search_index,
)
from pedalcast.llm.exact_search import integer_products, top_inner_products
from pedalcast.llm.queries import approximate_neighbours, exact_top_scores
from tests.compare import assert_same_rows, run_sql, collect_sorted
from tests.llm.corpus import VECTOR_SCHEMA, create_df, with_colliding_columns

INTEGER_VECTOR_SCHEMA = {**VECTOR_SCHEMA, "embedding": "array<bigint>"}
INVALID_VECTORS = [
    (90, None),
    (91, [1, None]),
    (92, [math.nan, 1]),
    (93, [1, -math.inf]),
    (None, [1, 1]),
]


@pytest.fixture
def many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_VALUES", 300)
    monkeypatch.setattr(tiles, "FAN_IN", 3)
    monkeypatch.setattr(tiles, "BLOCKS_PER_WAVE", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_batched_tiles_and_tree_reduction_return_exact_top_k_with_ties(
    spark, many_tiles
):
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 4))
    vectors[::3] = 2
    corpus_df = with_colliding_columns(
        create_df(spark, enumerate(vectors.tolist()), INTEGER_VECTOR_SCHEMA)
    )
    result_df = top_inner_products(corpus_df.filter("vec_id % 4 = 0"), corpus_df, k=7)
    expected = []
    for query_id in range(0, 300, 4):
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert collect_sorted(result_df) == expected


def test_exact_job_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, statements.EXACT_TOP_SCORES)
    assert_same_rows(exact_top_scores(spark, small_data), expected)


def test_exact_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.5, 2]),
        (1, [1.5, 2]),
        (1, [9, 9]),
        (2, [2]),
        (3, []),
        (4, [0, 0]),
        *INVALID_VECTORS,
    ]
    corpus_df = create_df(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        corpus_df.filter("vec_id IN (1, 92)"), corpus_df, skip_own=False
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, 6.25),
        (1, 2, 2, 3.0),
        (1, 3, 3, 0.0),
        (1, 4, 4, 0.0),
    ]


def test_integer_products_are_exact_beyond_double_precision_and_clamp_to_int64():
    left = np.array([[2**31 + 1, 1], [1, 2]])
    right = np.array([[2**31 + 3, 2], [-(2**62), 0], [3, 4]])
    assert integer_products(left, right).tolist() == [
        [(2**31 + 1) * (2**31 + 3) + 2, 1 - 2**63, 3 * 2**31 + 7],
        [2**31 + 7, -(2**62), 11],
    ]


def test_empty_queries_or_corpus_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, single_row_df).isEmpty()
    assert top_inner_products(single_row_df, empty_df).isEmpty()
    assert search_index(build_index(empty_df), single_row_df).isEmpty()


def test_approximate_job_reaches_90_percent_recall_with_exact_distances(
    spark, medium_data
):
    table = pq.read_table(medium_data / "embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    hits = collect_sorted(approximate_neighbours(spark, medium_data))
    recalled = []
    for query_idx in np.flatnonzero(ids % 100 == 0):
        distances = dict(zip(ids, np.linalg.norm(vectors - vectors[query_idx], axis=1)))
        del distances[ids[query_idx]]
        _, ranks, neighbour_ids, scores = zip(
            *(hit for hit in hits if hit[0] == ids[query_idx])
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbour_ids], rel=1e-14
        )
        recalled += [
            vec_id in neighbour_ids
            for vec_id in sorted(distances, key=distances.get)[:10]
        ]
    assert np.mean(recalled) >= 0.9


def test_approximate_search_handles_edge_case_vectors_and_many_duplicates(
    spark, many_tiles
):
    rows = [(1, [3, 4]), (1, [3, 4]), (2, [3]), (3, [0, 0]), (4, []), *INVALID_VECTORS]
    corpus_df = with_colliding_columns(
        create_df(spark, rows + [(n, [6, 8]) for n in range(100, 200)], VECTOR_SCHEMA)
    )
    queries_df = create_df(
        spark, [*rows, (101, [6, 8]), (7, [3, 4, 12])], VECTOR_SCHEMA
    ).filter("vec_id != 2")
    assert collect_sorted(search_index(build_index(corpus_df), queries_df, k=2)) == [
        *[(1, 1, 2, 4.0), (1, 2, 100, 5.0)],
        *[(7, 1, 1, 12.0), (7, 2, 2, math.sqrt(160))],
        *[(101, 1, 100, 0.0), (101, 2, 102, 0.0)],
    ]


def test_index_save_and_load_preserve_search_results(spark, many_tiles, output):
    vectors = np.random.default_rng(3).normal(size=(120, 5))
    corpus_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(corpus_df, seed=4)
    queries_df = corpus_df.filter("vec_id < 9")
    index.save(output)
    actual = collect_sorted(
        search_index(CodeIndex.load(spark, output), queries_df, confidence=0)
    )
    assert len(actual) == 90 and actual == collect_sorted(
        search_index(index, queries_df, confidence=0)
    )


def test_error_bound_is_calibrated_and_prunes_most_rerank_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(3, 1, (4000, 64))
    queries = rng.normal(3, 1, (20, 64))
    quantizer = Quantizer(vectors.mean(axis=0), bits=128, seed=0)
    codes = quantizer.encode(vectors)
    assert codes.packed.shape == (4000, 16)

    estimator = quantizer.estimator(codes)
    squared_distances = np.square(queries[:, None] - vectors).sum(axis=2)
    estimates, std_errors = estimator(queries)
    z_scores = (estimates - squared_distances) / std_errors
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.03)

    is_reranked = np.isfinite(rerank(estimator, vectors, 10, 1.9, queries))
    assert is_reranked.mean() < 0.25
    assert (
        np.take_along_axis(
            is_reranked, tiles.lowest(squared_distances, 10), axis=1
        ).mean()
        > 0.97
    )
