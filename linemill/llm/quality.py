"""Per-language quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    log2,
    spark_partition_id,
    xxhash64,
)

from linemill.llm import kneser_ney
from linemill.llm.corpus import save_for_join
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace

# Histogram bins per doubling of perplexity. Quantiles are overestimated by at most 0.02%.
_BINS_PER_BIT = 4096

# Weight of the prior (the caller's quantile), as a pseudo-count of labelled documents per language.
_PRIOR_DOCUMENTS = 100


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` of all rows whose id is labelled with ``quality`` 1 and never with 0."""
    workspace = Workspace(docs.sparkSession, "trusted")
    trusted_ids = save_for_join(
        _filter_valid_labels(labels).filter("quality = 1").select("doc_id"), workspace
    )
    return (
        docs.select("doc_id", "text")
        .join(trusted_ids, "doc_id", "left_semi")
        .select("text")
    )


def classify_quality(
    docs: DataFrame,
    model: kneser_ney.LanguageModel,
    quantile: float = 0.9,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, lang, perplexity``, the language's ``threshold`` and a ``keep`` flag per row.

    The threshold is a per-language perplexity quantile. Rows at or below it are kept, including all
    ties. A null language forms its own group, duplicate rows are counted individually, and null
    text is treated as empty.

    ``labels`` (``doc_id, quality``) should be a random sample of documents labelled 0 or 1. The
    more labels a language has, the further its quantile shifts from ``quantile`` towards its
    observed rate of good documents, so noisy languages are filtered more heavily than clean ones.
    An id with conflicting labels counts as bad. Null ids and labels are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    workspace = Workspace(docs.sparkSession, "quality")
    language_key = concat_ws("", isnull("lang").cast("string"), "lang")
    scored = workspace.save(kneser_ney.perplexities(docs, model)).withColumn(
        "language", language_key
    )

    histogram = scored.groupBy(
        "language", ceil(log2("perplexity") * _BINS_PER_BIT)
    ).agg(F.max("perplexity").alias("top"), count("*").alias("rows"))
    target_quantile = lit(quantile)
    if labels is not None:
        histogram = histogram.join(
            _estimate_good_rates(scored, labels, quantile), "language", "left"
        )
        target_quantile = coalesce("good_share", target_quantile)
    language_window = Window.partitionBy("language")
    thresholds = workspace.save(
        histogram.withColumn("documents", F.sum("rows").over(language_window))
        .withColumn("up_to_here", F.sum("rows").over(language_window.orderBy("top")))
        .filter(col("up_to_here") / col("documents") >= target_quantile)
        .groupBy("language", "documents")
        .agg(F.min("top").alias("threshold"))
    )
    hot_keys = find_hot_keys(thresholds, ["language"], "documents")
    # Salting on the id alone would give all rows with a null or heavily duplicated id the same salt.
    salted = scored.withColumn("spread", xxhash64("doc_id", spark_partition_id()))
    with_thresholds = salted_join(
        salted, thresholds, ["language"], "spread", hot=hot_keys
    )
    return with_thresholds.selectExpr(
        "doc_id", "lang", "perplexity", "threshold", "perplexity <= threshold AS keep"
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    deduplicated = labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int")).alias("quality")
    )
    return deduplicated.filter("quality IN (0, 1)")


def _estimate_good_rates(
    scored: DataFrame, labels: DataFrame, prior: float
) -> DataFrame:
    """Estimate ``good_share`` for each ``language`` that has labels, smoothed towards ``prior``."""
    labelled = (
        scored.select("doc_id", "language")
        .distinct()
        .join(_filter_valid_labels(labels), "doc_id")
    )
    good_rate = (F.sum("quality") + _PRIOR_DOCUMENTS * prior) / (
        count("*") + _PRIOR_DOCUMENTS
    )
    return labelled.groupBy("language").agg(good_rate.alias("good_share"))
