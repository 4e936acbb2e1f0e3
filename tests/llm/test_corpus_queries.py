"""Test the corpus queries and pipeline on the sample dataset, edge cases and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from linemill.llm import kneser_ney, quality, queries
from linemill.sinks.workspace import Workspace
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_documents, make_df
from tests.support import assert_same_rows, data_dir

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}

QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def join_labels(result):
    return result.toPandas().merge(
        pd.read_parquet(f"{data_dir('sf0.01')}/labels.parquet")
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.nearest_vectors]
)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    result = query(spark, input_dir)
    expected = connection.sql(queries.sql_definition(query.__name__))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_finds_base_license_phrases_at_any_position(spark):
    phrase_labels = dict(zip(queries.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))
    expected = []
    for row in queries.read(spark, data_dir("sf0.01")).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower().decode()
        )
        matches = {
            pos: label
            for phrase, label in phrase_labels.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        first_and_last = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((row.doc_id, len(words), len(matches), *first_and_last, labels))
    actual = queries.license_labels(spark, data_dir("sf0.01")).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in actual
    )


def test_detects_toxicity_in_held_out_documents(spark):
    held_out = join_labels(queries.toxicity_scores(spark, data_dir("sf0.01"))).query(
        "held_out"
    )
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out.query("toxic == 1").predicted.mean() >= 0.6


def test_quality_filter_keeps_good_documents_and_drops_most_bad_ones(spark):
    keep_flags = (
        join_labels(queries.perplexity_quality(spark, data_dir("sf0.01")))
        .groupby("quality")
        .keep
    )
    assert keep_flags.mean()[1] >= 0.98 and keep_flags.mean()[0] <= 0.45


def test_quality_filter_generalizes_to_held_out_documents(spark):
    docs = queries.read(spark, data_dir("sf0.01"))
    labels = queries.read(spark, data_dir("sf0.01"), "labels").where(
        ~queries.held_out()
    )
    model = kneser_ney.train(quality.trusted_texts(docs, labels))
    classified = quality.classify_quality(docs, model, labels=labels).where(
        queries.held_out()
    )
    keep_rates = join_labels(classified).groupby("quality").keep.mean()
    assert keep_rates[1] >= 0.9 and keep_rates[0] <= 0.45


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        assert list(results) == [[]] * len(QUERIES)


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    workspace = Workspace(spark, "test")
    sample_rows = queries.read(spark, input_dir).where("doc_id < 200").collect()
    edge_cases = [
        (doc_id and doc_id + 5000, text, None, None, None)
        for doc_id, text in make_edge_case_documents()
    ]
    docs = make_df(spark, [*sample_rows, *edge_cases], TABLE_SCHEMAS["documents"])
    columns = docs.columns
    results = [docs.select("doc_id", "text").collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = workspace.save(stage(spark, docs, input_dir))
        assert docs.columns == columns
        results.append(docs.select("doc_id", "text").collect())
    raw, non_toxic, deduped, trimmed, mixed = results

    assert set(non_toxic) < set(raw) and len(non_toxic) >= 0.8 * len(raw)
    assert set(deduped) < set(non_toxic)
    assert not any(n_links for *_, n_links in brute_force.similar_documents(deduped))
    assert {row[2] for row in brute_force.similar_documents(non_toxic)} == dict(
        deduped
    ).keys()
    passages = [
        passage
        for row in trimmed
        for passage in set(brute_force.extract_passages(row.text))
    ]
    assert set(trimmed) != set(deduped) and len(passages) == len(set(passages))
    assert set(mixed) <= set(trimmed) and len(mixed) > len(trimmed)
    assert docs.where(~length("text").eqNullSafe(col("n_chars"))).isEmpty()

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    text_hashes = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    assert_same_rows(
        tokens.select("doc_id", "decoded_sha256").collect(), text_hashes.collect()
    )
