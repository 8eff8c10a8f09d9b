import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from millrace.llm import queries
from millrace.llm.neighbors import HashTables, nearest_neighbors
from millrace.llm.tables import read_table
from tests.llm.corpus import table
from tests.support.compare import assert_rows_equal, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=20):
    for query_id in query_ids:
        scores = sorted(
            (-float(np.dot(vectors[query_id], vector)), neighbor_id)
            for neighbor_id, vector in vectors.items()
            if neighbor_id != query_id
        )
        yield from (
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(scores[:k], start=1)
        )


def assert_recall(result_df, vectors):
    actual = sorted(collect_tuples(result_df))
    expected = list(
        brute_force_knn(
            vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0]
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[neighbor_id]))
        for query_id, _, neighbor_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


def test_nearest_embeddings_query_meets_recall_target(spark, small_dir):
    assert_recall(
        queries.nearest_embeddings(spark, small_dir),
        dict(collect_tuples(read_table(spark, small_dir, "embeddings"))),
    )


def test_recall_with_varying_norms_and_duplicate_vectors_across_tiles(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.4, (1500, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = table(spark, vectors.items(), SCHEMA)
    assert_recall(
        nearest_neighbors(
            embeddings_df,
            col("vec_id") % 20 == 0,
            shard_values=24 * 400,
            query_block=30,
        ),
        vectors,
    )


def test_handles_edge_cases_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [-1.0, 0.0],
        2: [2.0, 5.0],
        3: [2.0, -5.0],
        4: [0.5, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *list(valid_vectors.items())[:4],
        (4, [0.5]),
        (2, valid_vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    result_df = nearest_neighbors(
        table(spark, rows, SCHEMA, ["score", "rank", "norm"]), lit(True)
    )
    assert_rows_equal(result_df, brute_force_knn(valid_vectors, valid_vectors))


def test_empty_input(spark):
    assert nearest_neighbors(table(spark, [], SCHEMA), lit(True)).count() == 0


def test_probes_are_ordered_by_hit_probability_and_prune_most_rows():
    rng = np.random.default_rng(2)
    hash_tables = HashTables.draw(64, tables=32, hashes=10, width=2.5, seed=0)
    orthogonal_vectors = rng.standard_normal((3000, 64)) * (np.arange(64) > 0)
    orthogonal_vectors /= np.linalg.norm(orthogonal_vectors, axis=1, keepdims=True)
    query = np.eye(64)[0]
    probes = hash_tables.probes(query, cosine=0.8, recall=0.95)
    neighbor_buckets = hash_tables.buckets(0.8 * query + 0.6 * orthogonal_vectors)
    half = len(probes) // 2
    assert np.isin(neighbor_buckets, probes).any(axis=1).mean() > 0.93
    assert (
        np.isin(hash_tables.buckets(orthogonal_vectors), probes).any(axis=1).mean()
        < 0.2
    )
    assert (
        np.isin(neighbor_buckets, probes[:half]).sum()
        > np.isin(neighbor_buckets, probes[-half:]).sum()
    )
    assert len(hash_tables.probes(query, cosine=0.4, recall=0.95)) > len(probes)
