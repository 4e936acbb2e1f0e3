"""A toxicity classifier on character n-grams scaled by naive Bayes (Wang and Manning, 2012).

Features record the presence of hashed n-grams, so an n-gram's weight is independent of text length.
Each feature is scaled by the log ratio of its document frequency in toxic and non-toxic texts, and
a logistic regression is fitted on the scaled features.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from linemill.learning.linear import fit_to_convergence
from linemill.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets
from linemill.llm.corpus import save_for_join
from linemill.llm.tasks import (
    BATCH_BYTES,
    columns,
    map_partitions,
    map_texts,
    nest_by_row,
    prefer_small_batches,
    broadcast_object,
    text_batches,
)
from linemill.sinks.workspace import Workspace

GRAM_SIZES = (3, 4, 5)

_SLOT_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the selected n-grams' sorted hash ``slots``, ``weights`` and a ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and feature index of each feature present, sorted by row then feature."""
        row_idx, slots = _extract_ngram_slots(texts, self._in_use)
        return row_idx, np.searchsorted(self.slots, slots)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_idx, feature_idx = self.features(texts)
        margin = self.bias + np.bincount(row_idx, self.weights[feature_idx], len(texts))
        return np.exp(-np.logaddexp(0, -margin))

    @cached_property
    def _in_use(self) -> np.ndarray:
        slot_mask = np.zeros(2**_SLOT_BITS, bool)
        slot_mask[self.slots] = True
        return slot_mask


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    min_lift: float = 3.0,
    min_g_statistic: float = 15.14,
    l2_penalty: float = 3.0,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    At most ``max_examples`` labelled ids are sampled by hash. An id or text with conflicting labels
    is treated as toxic, other label values are ignored, and texts are deduplicated. An n-gram is
    selected if it is at least ``min_lift`` times as frequent in toxic texts as in non-toxic ones and
    its G statistic reaches ``min_g_statistic`` (p = 0.0001 by default). All such n-grams are kept;
    the 2**22 hash slots they share bound the model size. ``l2_penalty`` is the regularisation
    strength relative to the summed loss. With no features, the model predicts the base rate.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "toxicity")
    examples, metrics = workspace.save_measured(
        _sample_training_examples(docs, labels, max_examples, workspace),
        count=count("*"),
        toxic=count_if("toxic"),
    )
    num_toxic = metrics["toxic"]
    num_nontoxic = metrics["count"] - metrics["toxic"]
    selected_features = []
    if num_toxic and num_nontoxic:
        is_informative = (col("evidence") >= min_g_statistic) & (
            col("ratio") >= math.log(min_lift)
        )
        ngrams = _compute_ngram_evidence(examples, num_toxic, num_nontoxic).filter(
            is_informative
        )
        selected_features = ngrams.select("slot", "ratio").toArrow().sort_by("slot")
    if not len(selected_features):
        workspace.clear()
        base_odds = (num_toxic + 1) / (num_nontoxic + 2)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), math.log(base_odds))

    slots, log_ratios = columns(selected_features, "slot", "ratio")
    vectors = workspace.save(
        _scaled_vectors(examples, ToxicityModel(slots, log_ratios, 0.0))
    )
    lr_model = fit_to_convergence(
        LogisticRegression(), vectors, l2_penalty / metrics["count"]
    )
    workspace.clear()
    return ToxicityModel(
        slots, log_ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` in [0, 1] and a 0/1 ``predicted`` label for each row.

    The score covers the full text and depends on nothing else. Null text is treated as empty.
    """
    scored = docs.select("doc_id", _build_scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, preserving all columns."""
    return docs.filter(_build_scorer(docs, model)("text") < 0.5)


def _build_scorer(docs: DataFrame, model: ToxicityModel):
    prefer_small_batches(docs.sparkSession)
    broadcast_model = broadcast_object(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = text_batches([pa.record_batch({"text": texts})])
        scores = [broadcast_model.value.scores(batch["text"]) for batch in batches]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return toxicity


def _extract_ngram_slots(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row index, n-gram slot) pairs, optionally filtered by ``slot_mask``."""
    padded_texts = [
        f" {(text or b'').decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    row_by_position = offsets_to_segment_ids(offsets) if slot_mask is None else None
    packed_pairs = np.empty(0, np.int64)
    for start in range(0, len(code_points), 2 * BATCH_BYTES):
        block = code_points[start : start + 2 * BATCH_BYTES + max(GRAM_SIZES) - 1]
        rolling_hashes = block * _MULTIPLIER
        pair_chunks = [packed_pairs]
        for size in range(2, max(GRAM_SIZES) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] ^ (rolling_hashes[:-1] >> 15) ^ block[size - 1 :]
            ) * _MULTIPLIER
            if size not in GRAM_SIZES:
                continue
            slots = rolling_hashes >> (32 - _SLOT_BITS)
            if slot_mask is None:
                positions = np.arange(len(slots))
                row_idx = row_by_position[start : start + len(slots)]
            else:
                positions = np.flatnonzero(slot_mask.take(slots))
                slots = slots[positions]
                row_idx = np.searchsorted(offsets, start + positions, "right") - 1
            pair_chunks.append(
                (row_idx << _SLOT_BITS | slots)[
                    positions + (start + size) <= offsets[1:][row_idx]
                ]
            )
        packed_pairs = np.sort(np.concatenate(pair_chunks))
        packed_pairs = packed_pairs[run_offsets(packed_pairs)[:-1]]
    return packed_pairs >> _SLOT_BITS, packed_pairs & (2**_SLOT_BITS - 1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled_texts = texts.join(save_for_join(sampled_labels, workspace), "doc_id")
    return labelled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _compute_ngram_evidence(
    examples: DataFrame, num_toxic: int, num_nontoxic: int
) -> DataFrame:
    """Return ``slot, ratio, evidence`` for the n-grams that are overrepresented in toxic texts.

    ``ratio`` is the smoothed log ratio of document frequencies and ``evidence`` is the G statistic.
    """

    def count_slots_by_label(batches):
        counts = np.zeros(2 << _SLOT_BITS, np.int32)
        for batch in text_batches(batches, BATCH_BYTES // 4):
            row_idx, slots = _extract_ngram_slots(batch["text"])
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            np.add.at(counts, 2 * slots + labels[row_idx], np.int32(1))
        seen_slots = np.flatnonzero(counts[::2] | counts[1::2])
        yield pa.table(
            {
                "slot": seen_slots,
                "good": counts[2 * seen_slots],
                "bad": counts[2 * seen_slots + 1],
            }
        )

    toxic_hits = col("bad")
    nontoxic_hits = col("good")
    total = num_toxic + num_nontoxic
    p_present = (toxic_hits + nontoxic_hits) / total
    p_absent = 1 - (toxic_hits + nontoxic_hits) / total
    contingency_cells = [
        (toxic_hits, p_present * num_toxic),
        (nontoxic_hits, p_present * num_nontoxic),
        (num_toxic - toxic_hits, p_absent * num_toxic),
        (num_nontoxic - nontoxic_hits, p_absent * num_nontoxic),
    ]
    g_statistic = 2 * sum(
        when(n > 0, n * ln(n / expected)).otherwise(0)
        for n, expected in contingency_cells
    )
    log_ratio = ln((toxic_hits + 1) / (num_toxic + 2)) - ln(
        (nontoxic_hits + 1) / (num_nontoxic + 2)
    )
    return (
        map_partitions(examples, count_slots_by_label, "slot long, good int, bad int")
        .groupBy("slot")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .filter(toxic_hits * num_nontoxic > nontoxic_hits * num_toxic)
        .select("slot", log_ratio.alias("ratio"), g_statistic.alias("evidence"))
    )


def _scaled_vectors(examples: DataFrame, nb_model: ToxicityModel) -> DataFrame:
    """Build ``label, features`` rows, setting each feature present to its naive Bayes weight."""
    broadcast_model = broadcast_object(examples.sparkSession, nb_model)

    def build_vectors(batch):
        model = broadcast_model.value
        num_rows = len(batch)
        row_idx, feature_idx = model.features(batch["text"])
        # The struct layout of Spark ML's VectorUDT, where type 0 is sparse.
        vector_fields = {
            "type": np.zeros(num_rows, np.int8),
            "size": np.full(num_rows, len(model.slots), np.int32),
            "indices": nest_by_row(
                row_idx, pa.array(feature_idx, pa.int32()), num_rows
            ),
            "values": nest_by_row(
                row_idx, pa.array(model.weights[feature_idx]), num_rows
            ),
        }
        features = pa.StructArray.from_arrays(
            list(vector_fields.values()), list(vector_fields)
        )
        return pa.table(
            {"label": batch["toxic"].cast(pa.float64()), "features": features}
        )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return map_texts(examples, build_vectors, schema).hint("rebalance")
