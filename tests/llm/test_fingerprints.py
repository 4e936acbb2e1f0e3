"""Test the algebraic properties of paragraph fingerprints."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, concat_ws, lit

from linemill.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    likeness,
)
from tests.llm.samples import make_edge_case_documents, make_df
from tests.support import assert_rows

PAIRS_SCHEMA = "a string, b string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = ["x\ny", "y\n\nx\n", "x\ny\nx", "x y", "x\n" * 65_536]
    texts += [text for _, text in make_edge_case_documents()]
    fingerprints = fingerprint_documents(make_df(spark, list(enumerate(texts)) * 2))
    multisets = [
        frozenset(Counter(filter(None, (text or "").split("\n"))).items())
        for text in texts
    ]
    pairs = {(multisets[doc_id], digest) for doc_id, digest in fingerprints.collect()}
    assert len(pairs) == len(set(multisets)) == len({digest for _, digest in pairs})
    assert (frozenset(), "0" * 512) in pairs
    plan = fingerprints._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    pairs = make_df(
        spark,
        [
            (make_paragraphs(range(9)), make_paragraphs([3, 20])),
            (None, "x"),
            ("x", None),
        ],
        PAIRS_SCHEMA,
    )
    first, second = col("a"), col("b")
    combined = fingerprint(concat_ws("\n", second, first))
    checks = pairs.select(
        insert_paragraphs(fingerprint(first), second) == combined,
        delete_paragraphs(combined, second) == fingerprint(first),
        insert_paragraphs(lit(None).cast("string"), second),
    )
    assert_rows(checks, [(True, True, None)] * 3)


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    rows = [
        (
            make_paragraphs(range(n, n + 20)),
            make_paragraphs(range(n + shift, n + shift + 20)),
            shift,
        )
        for n in range(0, 3000, 100)
        for shift in (0, 5, 10, 20)
    ]
    pairs = make_df(
        spark, [*rows, (None, "", -1), ("", "x", -2)], f"{PAIRS_SCHEMA}, shift int"
    )
    similarity = likeness(fingerprint(col("a")), fingerprint(col("b")))
    means = dict(pairs.groupBy("shift").agg(avg(similarity)).collect())
    assert means == pytest.approx(
        {0: 1, 5: 0.75, 10: 0.5, 20: 0.05, -1: 1, -2: 0}, abs=0.05
    )
