"""Tests for the physical plan properties that queries rely on to scale."""

import re
import time

import pytest
from linemill.plans import catalog
from linemill.plans.inputs import DataFolder
from linemill.settings import overridden
from tests.support import data_dir, get_physical_plan

QUERIES = catalog.queries()

# Queries that build a single lazy plan over one large table.
SINGLE_SCAN_QUERIES = """
    accepted_vs_best_answer all_pages_popularity_rank answer_wait_times approx_delay_quantiles
    backlink_lists building_peak_occupancy crawl_progress degree_distribution link_edges
    overlapping_appointments page_degrees post_reference_audit question_answer_counts
    rising_title_words sample_visits_per_visitee tag_monthly_league top_questions_per_tag
    top_visitors_per_visitee visitee_scorecard visitor_cohorts word_coverage
""".split()


@pytest.fixture
def plan(spark):
    """Yield a function that returns a query's physical plan with AQE and auto-broadcast disabled."""
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, conf):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_lines_once_without_python_udfs_or_cross_joins(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*line#", plan_text)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["document_top_words", "sample_visits_per_visitee", "top_visitors_per_visitee"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan(name))


def test_unused_timestamp_columns_are_not_parsed(plan):
    plan_text = plan("top_visitors_per_visitee")
    assert (
        "regexp_extract" not in plan_text
        and "ReadSchema: struct<line:string>" in plan_text
    )


def test_planning_is_fast_with_many_shuffle_partitions(spark):
    start_time = time.monotonic()
    with overridden(spark, {"spark.sql.shuffle.partitions": 4000}):
        get_physical_plan(QUERIES["backlink_lists"](spark, data_dir("sf0.001")))
    assert time.monotonic() - start_time < 60


def test_file_date_filter_is_pushed_down_to_scan(spark):
    history_df = (
        DataFolder(spark, data_dir("sf0.001")).links().where("file_date < '2023-07-01'")
    )
    assert "LessThan(file_date,2023-07-01)" in get_physical_plan(history_df)


def test_input_audit_does_not_use_raw_text_as_shuffle_key(plan):
    shuffles = re.findall(r"hashpartitioning\(.*", plan("input_audit"))
    assert shuffles and not any("line#" in shuffle for shuffle in shuffles)
