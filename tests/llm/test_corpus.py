"""Test surrogate key assignment for rows with duplicate or null ids."""

from collections import Counter

from pyspark.sql.functions import input_file_name

from linemill.llm.corpus import Corpus
from linemill.settings import overridden
from linemill.sinks.workspace import Workspace

TWELVE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_key_assignment_spreads_skewed_duplicates_across_tasks(spark):
    docs = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 3000 WHEN 1 THEN id END AS doc_id",
        "'the same' AS text",
    )
    with overridden(spark, TWELVE_PARTITIONS_CONF):
        texts = Corpus.of(docs, Workspace(spark, "test")).texts
    keys, ids, files = zip(
        *sorted(texts.select("key", "doc_id", input_file_name()).collect())
    )
    assert len(set(keys)) == 6000
    assert list(ids) == sorted([*range(1, 6000, 3), *[3000] * 2000]) + [None] * 2000
    assert max(Counter(files).values()) < 1000
