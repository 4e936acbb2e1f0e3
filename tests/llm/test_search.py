"""Test top-k vector search against brute-force scoring of all pairs."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linemill.llm import search
from tests.llm import brute_force
from tests.llm.samples import make_df
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 8))
    return (centroids[np.arange(count) % 6] + rng.normal(size=(count, 8)) / 20).tolist()


def assert_matches_brute_force(spark, rows, every):
    index = search.build_index(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    actual = search.top_k(index, col("vec_id") % every == 0)
    assert_rows(actual, brute_force.top_k(rows, lambda vec_id: vec_id % every == 0))


@pytest.mark.usefixtures("any_size")
def test_handles_clusters_with_unequal_norms_and_skewed_duplicates(spark):
    vectors = make_clustered_vectors(4000)
    rows = [
        (i, vectors[0] if i % 3 == 0 else vector) for i, vector in enumerate(vectors)
    ]
    assert_matches_brute_force(
        spark, [*rows, (200, vectors[200]), (-100, [0.0] * 8)], every=100
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid = [
        [],
        [-0.0001],
        [1.0, 2.0, 3.0],
        [123456.789, -99999.5],
        [1e12, 1.0],
        [-1e12, 1.0],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(invalid + valid), (None, [1.0])], every=1
    )


def test_query_with_tight_lower_bound_is_not_routed_to_distant_annuli(spark):
    vectors = np.array(make_clustered_vectors(3000))
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    index = search.build_index(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    kth_score = brute_force.top_k(rows, lambda vec_id: vec_id == 0)[-1][-1]
    query = index.vectors.filter("vec_id = 0").withColumn(
        "floor", lit(kth_score).cast("long")
    )
    layout = SimpleNamespace(value=(index.pivots, index.annuli, [1] * 100))
    routed = list(
        search._route_queries(query.toArrow().to_batches(), layout, slice(None))
    )
    assert 0 < sum(map(len, routed)) <= len(index.annuli) / 2
