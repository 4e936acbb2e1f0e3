"""Test exact substring deduplication against a brute-force count of all byte substrings."""

import pytest

from linemill.llm.repeats import remove_repeats
from linemill.llm.tasks import BATCH_BYTES
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_documents, make_df, generate_text
from tests.support import assert_same_rows


def collect_repeat_removals(spark, docs, length=200):
    rows = remove_repeats(make_df(spark, docs), length).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("length", [200, 16])
def test_matches_brute_force_on_edge_cases(spark, length):
    docs = make_edge_case_documents()
    assert_same_rows(
        collect_repeat_removals(spark, docs, length),
        brute_force.remove_repeats(docs, length),
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    digits = "".join(map(str, range(1000, 1200)))
    short = digits[:199]
    exact = digits[200:400]
    split_text = digits[400:700]
    texts = [
        short + "a",
        short + "b",
        exact + "é",
        exact + "è",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    docs = list(enumerate([*texts, "x" * 200, "y" * 201]))
    spans = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_repeat_removals(spark, docs)
        if spans
    }
    assert spans == {2: [(0, 201)], 3: [(0, 201)], 8: [(0, 201)]}


def test_removes_repeat_across_segment_boundary_in_long_text(spark):
    long_text = generate_text(1, 150_000).encode("ascii", "ignore").decode()
    start = BATCH_BYTES - 150
    docs = [(1, long_text), (2, long_text[start : start + 300]), (3, "z" * 600_000)]
    spans = {
        doc_id: spans for doc_id, _, spans, _ in collect_repeat_removals(spark, docs)
    }
    assert spans == {1: [(start, start + 300)], 2: [(0, 300)], 3: [(0, 600_000)]}
