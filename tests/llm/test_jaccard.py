"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import logging
import random

import pytest

from linemill.llm.jaccard import drop_near_duplicates, similar_documents
from linemill.llm.parcels import BUCKET_BYTES
from linemill.settings import overridden
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_documents,
    replace_words,
    make_df,
    generate_text,
)
from tests.support import assert_rows


@pytest.mark.usefixtures("any_size")
def test_components_and_link_counts_match_brute_force_on_edge_cases(spark):
    docs = make_edge_case_documents()
    assert_rows(
        similar_documents(make_df(spark, docs)), brute_force.similar_documents(docs)
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    docs = [
        (1, "a b c"),
        (2, "a b c d"),
        (3, "e f g h i j"),
        (4, "e f g h i k"),
        (5, "l m n o"),
        (6, "l m n p"),
        (7, "l m n"),
    ]
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 1),
        (6, 5, 1),
        (7, 5, 2),
    ]
    assert_rows(
        similar_documents(make_df(spark, docs), words=1).drop("n_shingles"), expected
    )


def test_counts_100_million_links_without_materializing_pairs(spark):
    text_expr = (
        f"concat('{generate_text(1, 24)} ', if(id % 2 = 0, 'same', string(id))) AS text"
    )
    components = similar_documents(
        spark.range(15_000).selectExpr("id AS doc_id", text_expr)
    )
    assert_rows(
        components.groupBy("component_id", "n_links").count(), [(0, 14_999, 15_000)]
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (3, "A b"),
        (3, "A b"),
        (3, "c"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    docs = make_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(3, "A b", "key"), (3, "c", "key"), (4, None, "key"), (5, None, "key")]
    assert_rows(deduped.select("doc_id", "text", "key"), expected)


def make_near_threshold_docs():
    """Build documents from small letter sets, with many pairs at or just below the threshold."""
    rng = random.Random(0)
    return [(i, " ".join(rng.sample("abcdefghijklmn", 6 + i % 4))) for i in range(160)]


def test_link_counts_are_exact_across_many_shards(spark):
    docs = make_near_threshold_docs()
    with overridden(spark, {BUCKET_BYTES: 2**16}):
        actual = similar_documents(make_df(spark, docs), words=1)
    assert_rows(actual, brute_force.similar_documents(docs, size=1))


def deduplicate_with_tiny_shards(spark, caplog, docs, **options):
    """Deduplicate and return the retained ids and the number of probes in each search round."""
    with overridden(spark, {BUCKET_BYTES: 2**16}), caplog.at_level(
        logging.INFO, "linemill"
    ):
        deduped = (
            drop_near_duplicates(make_df(spark, docs), **options)
            .select("doc_id")
            .collect()
        )
    probe_counts = [
        record.args[0] for record in caplog.records if record.name.endswith("jaccard")
    ]
    return sorted(row.doc_id for row in deduped), probe_counts


def test_deduplicating_distinct_near_duplicates_needs_few_probes_per_document(
    spark, caplog
):
    article = generate_text(1, 300)
    docs = [(i, replace_words(article, i, 299 - i % 97)) for i in range(150)]
    retained_ids, probe_counts = deduplicate_with_tiny_shards(spark, caplog, docs)
    assert retained_ids == [0] and 0 < sum(probe_counts) <= 3 * len(docs)


def test_deduplication_does_not_split_sparse_components(spark, caplog):
    docs = make_near_threshold_docs()
    retained_ids, (_, second_round_probes) = deduplicate_with_tiny_shards(
        spark, caplog, docs, words=1
    )
    assert retained_ids == sorted(
        {row[2] for row in brute_force.similar_documents(docs, size=1)}
    )
    assert second_round_probes and 10 < len(retained_ids) < 130
