"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
Rows with null or duplicate ids are processed normally, null text is treated as empty but remains
null, and empty input produces empty output. The stages share executors, so each one starts by
releasing the executor memory held by the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linemill.llm import bpe, jaccard, mixing, passages, queries, toxicity
from linemill.llm.tasks import release_executor_memory
from linemill.sinks.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    release_executor_memory(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact or near duplicates, and all documents with no words."""
    release_executor_memory(spark)
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``."""
    release_executor_memory(spark)
    deduped_df = passages.drop_repeated_passages(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    release_executor_memory(spark)
    return mixing.mix_sources(docs, mixing.plan_mix(docs, queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and checksums of the ids and decoded text."""
    release_executor_memory(spark)
    encoded_df = bpe.encode_documents(docs, bpe.default_tokenizer(), round_trip=True)
    return queries.with_token_digests(encoded_df)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    workspace = Workspace(spark, "pipeline")
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.save(stage(spark, docs, sf_dir))
        workspace.discard(previous_docs)
    return docs
