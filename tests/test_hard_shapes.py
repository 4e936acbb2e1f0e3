"""Tests for pathological inputs where a naive algorithm would be incorrect or never finish."""

import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from linemill.jobs.links import prune_dead_ends
from linemill.operators.graph import components, cycles, neighbours, walks
from linemill.operators.visits import meetings
from linemill.settings import overridden
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    make_adjacency_df,
    read_report_lines,
)

NINE_AM = "TIMESTAMP_NTZ '2023-01-02 09:00:00'"


def test_long_chain_is_single_connected_component(spark):
    chain_df = spark.range(3000).selectExpr("id AS page", "array(id + 1) AS links")
    components_df = (
        components.link_components(chain_df)
        .groupBy("component", "component_size")
        .count()
    )
    assert_rows(components_df, [(0, 3001, 3001)])


def distances(graph):
    return walks.distance_from(graph, graph.sparkSession.range(1).toDF("page"))


@pytest.mark.parametrize(
    "walk, column, expected",
    [
        (distances, "distance", lambda depth: depth),
        (walks.dead_ends, "removed_in", lambda depth: 25 - depth),
        (cycles.bow_tie, "region", lambda depth: "out"),
    ],
    ids=["distances", "dead_ends", "bow_tie"],
)
def test_traversal_shrinks_working_set_on_large_graph_with_long_tail(
    spark, caplog, walk, column, expected
):
    core_size = 20_000
    links_expr = f"transform(sequence(0, 7), n -> (8 * id + n) % {core_size}) AS links"
    core_df = spark.range(core_size).selectExpr("id AS page", links_expr)
    tail_df = spark.range(24).selectExpr("-id AS page", "array(-id - 1) AS links")
    with caplog.at_level(logging.INFO, "linemill.operators.graph.iteration"):
        result_df = (
            walk(core_df.union(tail_df)).filter("page < 0").select("page", column)
        )
    assert_rows(result_df, [(-depth, expected(depth)) for depth in range(1, 25)])
    working_set_sizes = [
        record.args[1] for record in caplog.records if "hops" in record.msg
    ]
    assert working_set_sizes[0] > 8 * core_size and min(working_set_sizes) < 200


def test_bow_tie_core_can_exclude_highest_degree_page(spark):
    lines = ["1: 2", "2: 3", "3: 1 9", "8: 1 9", "6: 9", "9: 10 11", "4: 5", "5: 4"]
    core_rows = [(page, 1, 3, "core") for page in (1, 2, 3)]
    out_rows = [(page, page, 1, "out") for page in (9, 10, 11)]
    remaining_rows = [
        (8, 8, 1, "in"),
        (6, 6, 1, "other"),
        (4, 4, 2, "other"),
        (5, 4, 2, "other"),
    ]
    assert_rows(
        cycles.bow_tie(make_adjacency_df(spark, lines)),
        core_rows + out_rows + remaining_rows,
    )


def test_pruning_preserves_duplicate_edges_and_self_loops(spark, tmp_path):
    graph = make_adjacency_df(spark, ["a: b b c", "b: b", "c: d e", "d: e"], named=True)
    removals_df = prune_dead_ends(graph, str(tmp_path))
    assert_rows(removals_df, [("a", None), ("b", None), ("c", 3), ("d", 2), ("e", 1)])
    assert sorted(read_report_lines(tmp_path)) == ["a: b b", "b: b"]
    chunked_df = walks.remove_dead_ends(graph, removals_df, targets_per_line=1)
    assert_rows(chunked_df, [("a", ["b"]), ("a", ["b"]), ("b", ["b"])])


def test_triangle_count_scales_to_hub_with_billions_of_neighbour_pairs(spark):
    num_spokes = 100_000
    wheel_df = spark.range(num_spokes).selectExpr(
        "id AS page", f"array(-1, (id + 1) % {num_spokes}) AS links"
    )
    histogram_df = (
        neighbours.page_triangles(wheel_df).groupBy("neighbours", "triangles").count()
    )
    assert_rows(histogram_df, [(3, 2, num_spokes), (num_spokes, num_spokes, 1)])


def test_triangle_count_scales_to_hub_with_zero_in_degree(spark):
    num_spokes = 100_000
    cycle_df = spark.range(num_spokes).selectExpr(
        "id AS page", f"array((id + 1) % {num_spokes}) AS links"
    )
    hub_df = spark.range(0, num_spokes, 25_000).selectExpr(
        "-1L", "sequence(id, id + 24999)"
    )
    histogram_df = (
        neighbours.page_triangles(cycle_df.union(hub_df))
        .groupBy("neighbours", "triangles")
        .count()
    )
    assert_rows(histogram_df, [(3, 2, num_spokes), (num_spokes, num_spokes, 1)])


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_triangle_count_ignores_duplicates_self_loops_and_malformed_lines(
    spark, settings
):
    max_id = 2**63 - 1
    # The malformed lines are synthetic.
    lines = [
        *["0: -1 -1 0"] * 9,
        f"-1: 0 {max_id}",
        f"0: {max_id} 4",
        "5: 5",
        "6:",
        None,
        "",
        "4: x -1",
    ]
    with overridden(spark, settings):
        assert_rows(
            neighbours.page_triangles(make_adjacency_df(spark, lines)),
            [(0, 3, 1, 1 / 3), (-1, 2, 1, 1.0), (max_id, 2, 1, 1.0), (4, 1, 0, 0.0)]
            + [(5, 0, 0, 0.0), (6, 0, 0, 0.0)],
        )
        assert neighbours.page_triangles(make_adjacency_df(spark, [None])).isEmpty()


def test_co_visitors_scales_to_meeting_with_billions_of_pairs(spark):
    visitors_df = spark.range(100_000).selectExpr(
        "id", "string(id) AS visitor", f"{NINE_AM} AS appt_ts"
    )
    visits_df = visitors_df.withColumn(
        "booking", expr("explode(array('rally', string(id div 2)))")
    )
    pair_counts_df = (
        meetings.co_visitors(visits_df).groupBy("meetings", "first_appt").count()
    )
    assert_rows(pair_counts_df, [(2, datetime(2023, 1, 2, 9), 50_000)])


def test_overlapping_appointments_scales_to_visitor_with_billions_of_overlaps(spark):
    visits_df = spark.range(60_000).selectExpr(
        "'courier' AS visitor",
        "concat('desk ', id % 3) AS visitee",
        f"{NINE_AM} AS appt_ts",
        f"timestampadd(MINUTE, id + 1, {NINE_AM}) AS appt_end_ts",
    )
    histogram_df = (
        meetings.overlapping_appointments(visits_df).groupBy("clashes").count()
    )
    assert_rows(histogram_df, [(40_000, 60_000)])
