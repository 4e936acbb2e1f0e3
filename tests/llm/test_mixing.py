"""Test source mixing plans and sampling against hand-computed targets."""

import pytest
from pyspark.sql.functions import expr

from linemill.llm.mixing import sample_copy_counts, mix_sources, plan_mix
from tests.llm.samples import make_df
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.usefixtures("any_size")
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 30, "c": 0, "é": 150, None: 110}
    rows = [(None, "w\v" * size or None, source) for source, size in sizes.items()]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    plan = plan_mix(docs, (3, 1, 2))
    targets = {"B": 20.0, "a": 150.0, "b": 60.0, "c": 0.0, "é": 150.0, None: 220.0}
    assert_rows(plan.select("source", "target"), targets.items())
    mixed = mix_sources(docs, plan)
    assert mixed.columns == docs.columns
    integer_rate_counts = (
        mixed.filter("source IS DISTINCT FROM 'a'").groupBy("source").count()
    )
    assert_rows(integer_rate_counts, {"B": 2, "b": 2, "c": 1, "é": 1, None: 2}.items())


def test_named_weights_respect_max_rate_when_budget_is_unreachable(spark):
    docs = make_df(
        spark,
        [(1, "a b", "x"), (1, "a b", "x"), (2, "c d", None), (3, "e", "y")],
        DOCS_SCHEMA,
    )
    plan = plan_mix(docs, {"x": 1, None: 5, "absent": 9}, budget=10, max_rate=3)
    assert_rows(
        plan, [("x", 2, 4, 12.0, 3.0), (None, 1, 1, 3.0, 3.0), ("y", 1, 1, 0.0, 0.0)]
    )


def test_sampling_approximates_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 5)) AS source",
    )
    plan = plan_mix(docs, (3, 1, 2))
    sampled = sample_copy_counts(docs, plan)
    totals = sampled.groupBy("row.source", "target").agg(
        expr("sum(copies * (row.doc_id % 7))")
    )
    assert all(
        words == pytest.approx(target, rel=0.03)
        for _, target, words in totals.collect()
    )
    assert sampled.exceptAll(sample_copy_counts(docs.repartition(5), plan)).isEmpty()
    assert not sampled.exceptAll(sample_copy_counts(docs, plan, seed=1)).isEmpty()


@pytest.mark.usefixtures("any_size")
def test_sampling_approximates_target_for_source_of_duplicate_rows(spark):
    docs = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS doc_id",
        "'one two' AS text",
        "string(id % 3) AS source",
        "map('half', id % 2) AS ticket",
    )
    plan = plan_mix(docs, (1,))

    def collect_copy_counts(df):
        grouped = sample_copy_counts(df, plan).groupBy(
            "row.source", "row.doc_id", "row.ticket.half"
        )
        return grouped.sum("copies").collect()

    copy_counts = collect_copy_counts(docs)
    for source in "012":
        copies = sum(row[-1] for row in copy_counts if row.source == source)
        assert copies == pytest.approx(4500, rel=0.03)
    assert set(collect_copy_counts(docs.repartition(5))) == set(copy_counts)
