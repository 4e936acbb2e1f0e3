"""Tests that iterative algorithms avoid reshuffling their tables and mostly shuffle only updates."""

import numpy as np
import pytest
from linemill.learning.topics import title_topics
from linemill.operators.graph.neighbours import page_triangles
from linemill.operators.words import Tokenizer
from linemill.settings import overridden
from tests.support import measure_shuffle_bytes

NUM_PAGES = 4000
NUM_LINKS = 12 * NUM_PAGES


def make_clustered_graph(spark, id_template="{}"):
    """Build a graph where two thirds of each page's links stay within its 40-page cluster."""
    target_expr = f"if(n < 8, id - id % 40 + pmod(xxhash64(id, n), 40), pmod(xxhash64(id, n), {NUM_PAGES}))"
    links_expr = f"transform(sequence(0, 11), n -> {id_template.format(target_expr)})"
    return spark.range(NUM_PAGES).selectExpr(
        f"{id_template.format('id')} AS page", f"{links_expr} AS links"
    )


def test_triangle_count_does_not_shuffle_neighbour_names_per_edge(spark):
    graph = make_clustered_graph(spark, "sha2(string({}), 256)")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle_bytes(spark, lambda: page_triangles(graph).collect())
            < 250 * NUM_LINKS
        )


def test_topic_model_does_not_shuffle_title_topics_per_iteration(spark):
    words_expr = "transform(sequence(0, 2), n -> concat('w', id % 10, 'x', pmod(xxhash64(id, n), 20)))"
    titles_df = spark.range(8000).selectExpr(
        "string(id) AS page", f"array_join({words_expr}, ' ') AS line"
    )
    tokenizer = Tokenizer(" ", spark.createDataFrame([], "word string"))
    assert (
        measure_shuffle_bytes(
            spark, lambda: title_topics(titles_df, tokenizer).collect()
        )
        < 400 * 8000
    )
