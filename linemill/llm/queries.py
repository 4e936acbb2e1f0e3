"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    size,
)

from linemill.llm import (
    bpe,
    fingerprints,
    jaccard,
    kneser_ney,
    licenses,
    mixing,
    passages,
    quality,
    repeats,
    search,
    toxicity,
)
from linemill.llm.spans import covered_bytes

# Mixing weights, assigned cyclically to the sources sorted by name in code point order.
SOURCE_WEIGHTS = (3, 1, 2)

# Licence phrases whose match positions are reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the documents labelled good and return each perplexity and keep flag."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels")
    model = kneser_ney.train(quality.trusted_texts(docs, labels))
    return quality.classify_quality(docs, model, labels=labels)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best match score and base phrase positions."""

    def concat_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = col("base")
    scanned = licenses.scan_licenses(read(spark, data_dir))
    filtered_matches = F.filter(
        matches, lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    scanned = scanned.withColumn("base", filtered_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read(spark, data_dir)
    sampled = mixing.sample_copy_counts(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))
    return sampled.withColumn("size", mixing.word_count(col("row.text"))).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have a near-duplicate in an earlier document."""
    return passages.repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        size("spans").cast("long").alias("n_spans"),
        covered_bytes(col("spans")).alias("n_removed"),
        "source_ids",
        "spans",
        "text",
    )


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. False for a null id."""
    return expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out split."""
    train_labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(read(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    scored = toxicity.score_toxicity(
        read(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return jaccard.similar_documents(read(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read(spark, data_dir), bpe.default_tokenizer(), round_trip=True
    )
    return with_token_digests(encoded).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``ids`` with the token count and checksums of ``ids`` and ``decoded``."""
    return encoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint from its paragraphs."""
    return fingerprints.fingerprint_documents(read(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of each embedding whose id is a multiple of 100."""
    index = search.build_index(read(spark, data_dir, "embeddings"))
    return search.top_k(index, col("vec_id") % 100 == 0)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a checksum of the rest."""
    return repeats.remove_repeats(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = (
    perplexity_quality,
    license_labels,
    source_mix,
    repeated_passages,
    toxicity_scores,
    near_duplicate_groups,
    token_digests,
    document_fingerprints,
    nearest_vectors,
    repeated_bytes,
)
