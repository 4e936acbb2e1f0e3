"""Exact top-k inner product search using a pivot-distance index (after Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it, which assigns it to an annulus
around that pivot. By the triangle inequality, a query is at least as far from any vector in an
annulus as from the annulus itself, which gives an upper bound on the score. Each query probes the
annuli in descending order of that bound, in rounds of increasing size, and stops once all remaining
bounds are below its k-th best score. Queries are shuffled in blocks, and the indexed vectors are
never collected or broadcast in full.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from linemill.llm.arrays import split_by_load, run_offsets
from linemill.llm.corpus import assign_row_keys
from linemill.llm.parcels import bucket_bytes, serialize_table, deserialize_tables
from linemill.llm.tasks import (
    columns,
    coalesce_tables,
    map_partitions,
    broadcast_object,
)
from linemill.sinks.workspace import Workspace

MAX_PIVOTS = 1024
ANNULI_PER_PIVOT = 4

# Maximum total number of vector components in the sample used to fit the pivots.
SAMPLE_COMPONENTS = 2**21

_FITTING_STEPS = 8
_ROUND_GROWTH = 16
_RING_VECTORS = 1024
_CELLS_PER_BATCH = 2**21
_BLOCK_BYTES = 2**17

# Upper bounds are padded by this fraction of the squared norms to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6

_IS_FINITE = "coalesce(abs(double(x)) < double('inf'), false)"
_CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index over ``vectors`` (``key, vec_id, vector, annulus, distance``).

    ``annuli`` holds per-annulus statistics: ``annulus, size``, the ``inner`` and ``outer`` radii, and
    the maximum squared norm, ``longest``. It has at most ``MAX_PIVOTS * ANNULI_PER_PIVOT`` rows.
    """

    vectors: DataFrame
    pivots: np.ndarray
    annuli: pa.Table


def build_index(embeddings: DataFrame, scale: int = 1024) -> PivotIndex:
    """Index ``vec_id, embedding`` rows, quantizing each component to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows with
    duplicate ids are indexed separately. Shorter vectors are zero-padded.
    """
    workspace = Workspace(embeddings.sparkSession, "pivot-index")
    quantized = embeddings.filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {_IS_FINITE})"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )
    rows, num_rows = assign_row_keys(quantized, "vec_id", "vector", lit(1), workspace)
    rows = rows.select("key", "row.*")
    dim = rows.agg(F.max(size("vector"))).first()[0] or 1
    sample = (
        rows.orderBy(xxhash64("key")).limit(max(1, SAMPLE_COMPONENTS // dim)).toArrow()
    )
    num_pivots = min(MAX_PIVOTS, math.isqrt(num_rows) // 8 + 1)
    pivots, radii = _fit_pivots(
        _to_matrix(sample["vector"], dim).astype(float), num_pivots
    )

    pivots_and_radii = broadcast_object(embeddings.sparkSession, (pivots, radii))
    vectors = workspace.save(
        map_partitions(
            rows,
            lambda batches: _place(batches, *pivots_and_radii.value),
            f"{rows.schema.toNullable().toDDL()}, annulus long, distance double, length double",
        )
    )
    annuli = vectors.groupBy("annulus").agg(
        count("*").alias("size"),
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("length").alias("longest"),
    )
    return PivotIndex(
        vectors.drop("length"), pivots, annuli.toArrow().sort_by("annulus")
    )


def top_k(index: PivotIndex, is_query: Column, k: int = 10) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Queries are the indexed rows that satisfy ``is_query``, a predicate on ``vec_id``. Each is
    compared with every row except itself. Ranks start at 1 and ties go to the smaller id. A query
    with fewer than ``k`` candidates returns all of them. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.vectors.sparkSession
    workspace = Workspace(spark, "top-k")
    queries = workspace.save(
        index.vectors.filter(is_query).select("key", "vec_id", "vector")
    )
    # Split large annuli (e.g. from a heavily duplicated vector) into slices to limit skew.
    slice_capacity = max(1, bucket_bytes(spark) // (8 * index.pivots.shape[1]))
    annulus_ids, sizes = columns(index.annuli, "annulus", "size")
    slice_counts = np.ones(annulus_ids.max(initial=0) + 1, np.int64)
    slice_counts[annulus_ids] = -(-sizes // slice_capacity)
    slice_id = pmod(xxhash64("key"), get(lit(slice_counts), col("annulus").cast("int")))
    sliced_vectors = index.vectors.withColumn("slice", slice_id)
    layout = broadcast_object(spark, (index.pivots, index.annuli, slice_counts))

    top_matches = spark.createDataFrame([], f"{_CANDIDATE_SCHEMA}, rank int")
    probe_start, probe_end = 0, 1
    while probe_start < len(annulus_ids):
        thresholds = top_matches.filter(col("rank") == k).selectExpr(
            "query AS key", "score AS floor"
        )
        query_blocks = map_partitions(
            queries.join(thresholds, "key", "left"),
            partial(_route_queries, layout=layout, turn=slice(probe_start, probe_end)),
            "annulus long, slice long, block binary",
        )
        candidates = (
            sliced_vectors.unionByName(query_blocks, allowMissingColumns=True)
            .repartition("annulus", "slice")
            .sortWithinPartitions("annulus", "slice", asc_nulls_last("distance"))
            .transform(
                map_partitions,
                partial(_search_slices, layout=layout, k=k),
                _CANDIDATE_SCHEMA,
            )
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        ranked = (
            top_matches.drop("rank").unionByName(candidates).withColumn("rank", rank)
        )
        previous_matches = top_matches
        top_matches = workspace.save(ranked.filter(col("rank") <= k))
        workspace.discard(previous_matches)
        probe_start = probe_end
        probe_end = probe_end * _ROUND_GROWTH
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * (points @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit pivots with a few k-means iterations and return them with their annulus boundary radii."""
    sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:num_pivots], axis=0)
    chunks = list(split_by_load(np.full(len(sample), len(pivots)), _CELLS_PER_BATCH))
    for _ in range(_FITTING_STEPS):
        assignments = np.hstack(
            [_distances(sample[chunk], pivots).argmin(axis=1) for chunk in chunks]
        )
        clusters = [
            sample[assignments == pivot_id] for pivot_id in np.unique(assignments)
        ]
        pivots = np.array([cluster.mean(axis=0) for cluster in clusters])
    quantiles = np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT
    cluster_distances = (
        np.sqrt(_squared_norms(cluster - pivot))
        for cluster, pivot in zip(clusters, pivots)
    )
    return pivots, np.array(
        [np.quantile(distances, quantiles) for distances in cluster_distances]
    )


def _place(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radii: np.ndarray
) -> Iterator[pa.Table]:
    for batch in batches:
        for chunk in split_by_load(np.full(len(batch), len(pivots)), _CELLS_PER_BATCH):
            rows = pa.table(batch[chunk])
            points = _to_matrix(rows["vector"], pivots.shape[1])
            distances = _distances(points, pivots)
            pivot_ids = distances.argmin(axis=1)
            min_distances = distances.min(axis=1)
            annulus_ids = pivot_ids * ANNULI_PER_PIVOT + (
                min_distances[:, None] > radii[pivot_ids]
            ).sum(axis=1)
            new_columns = {
                "annulus": annulus_ids,
                "distance": min_distances,
                "length": _squared_norms(points),
            }
            yield pa.table(dict(zip(rows.column_names, rows.columns)) | new_columns)


def _score_upper_bound(length, distance, inner, outer, max_sq_norm) -> np.ndarray:
    """Return a score upper bound for a query with squared norm ``length`` at ``distance`` from a pivot."""
    min_distance = np.maximum(0, np.maximum(inner - distance, distance - outer))
    tolerance = _ROUNDING_TOLERANCE * (length + max_sq_norm + distance**2 + outer**2)
    return (length + max_sq_norm - min_distance**2) / 2 + tolerance


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout, turn: slice
) -> Iterator[pa.Table]:
    """Route each query to the annuli in the ``turn`` range of its probe order.

    Annuli whose upper bound is below the query's k-th best score are pruned.
    """
    pivots, annuli, slice_counts = layout.value
    annulus_ids, *annulus_stats = columns(
        annuli, "annulus", "inner", "outer", "longest"
    )
    for batch in batches:
        cells_per_query = max(len(annulus_ids), _RING_VECTORS)
        for chunk in split_by_load(
            np.full(len(batch), cells_per_query), _CELLS_PER_BATCH
        ):
            block = pa.table(batch[chunk])
            points = _to_matrix(block["vector"], pivots.shape[1])
            # Avoid a matrix product here: its rounding depends on the block, and the probe order
            # must be identical in every round.
            distances = np.column_stack(
                [np.sqrt(_squared_norms(points - pivot)) for pivot in pivots]
            )
            distances = distances[:, annulus_ids // ANNULI_PER_PIVOT]
            upper_bounds = _score_upper_bound(
                _squared_norms(points)[:, None], distances, *annulus_stats
            )
            should_probe = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                should_probe,
                np.lexsort((distances, -upper_bounds))[:, turn],
                True,
                axis=1,
            )
            should_probe &= upper_bounds >= _kth_best_scores(block)[:, None]
            for i in np.flatnonzero(should_probe.any(axis=0)):
                payload = serialize_table(block.filter(should_probe[:, i]))
                for slice_id in range(slice_counts[annulus_ids[i]]):
                    yield pa.table(
                        {
                            "annulus": [annulus_ids[i]],
                            "slice": [slice_id],
                            "block": [payload],
                        }
                    )


def _kth_best_scores(block: pa.Table) -> np.ndarray:
    """Return each query's k-th best score so far, or -inf if missing or clamped to the int64 minimum."""
    thresholds = block["floor"].fill_null(_INT64_INFO.min).to_numpy()
    return np.where(thresholds == _INT64_INFO.min, -np.inf, thresholds)


def _search_slices(
    batches: Iterator[pa.RecordBatch], layout, k: int
) -> Iterator[pa.Table]:
    """Search each slice. Expects its vectors sorted by distance, followed by its query blocks."""
    pivots = layout.value[0]
    annulus_slice, vector_batches, current_key = None, [], None
    for batch in batches:
        annulus_ids, slice_ids = columns(batch, "annulus", "slice")
        is_block = batch["block"].is_valid().to_numpy(zero_copy_only=False)
        offsets = run_offsets(annulus_ids, slice_ids, is_block)
        for start, end in zip(offsets[:-1], offsets[1:]):
            if current_key != (annulus_ids[start], slice_ids[start]):
                annulus_slice, vector_batches, current_key = (
                    None,
                    [],
                    (annulus_ids[start], slice_ids[start]),
                )
            if not is_block[start]:
                vector_batches.append(batch[start:end])
            elif vector_batches:
                pivot = pivots[annulus_ids[start] // ANNULI_PER_PIVOT]
                annulus_slice = annulus_slice or _AnnulusSlice(
                    pa.Table.from_batches(vector_batches), pivot
                )
                query_blocks = coalesce_tables(
                    deserialize_tables(batch[start:end]["block"]), _BLOCK_BYTES
                )
                yield from (annulus_slice.best_of(block, k) for block in query_blocks)


class _AnnulusSlice:
    """The vectors in one slice of an annulus, sorted by ascending distance from its pivot."""

    def __init__(self, rows: pa.Table, pivot: np.ndarray):
        self._pivot = pivot
        self._points = _to_matrix(rows["vector"], len(pivot))
        self._keys, self._ids, self._distances = columns(
            rows, "key", "vec_id", "distance"
        )
        self._lengths = _squared_norms(self._points)

    def best_of(self, block: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` in this slice, pruning rings by their score upper bound."""
        points = _to_matrix(block["vector"], len(self._pivot))
        thresholds = _kth_best_scores(block)
        query_keys, query_ids = columns(block, "key", "vec_id")
        sq_norms = _squared_norms(points)
        distances = np.sqrt(_squared_norms(points - self._pivot))
        query_rows = vec_ids = scores = np.empty(0, np.int64)
        for start in range(0, len(self._keys), _RING_VECTORS):
            ring = slice(start, start + _RING_VECTORS)
            radii = self._distances[ring][[0, -1]]
            max_sq_norm = self._lengths[ring].max()
            active = np.flatnonzero(
                _score_upper_bound(sq_norms, distances, *radii, max_sq_norm)
                >= thresholds
            )
            ring_scores = _inner_products(points[active], self._points[ring])
            # Keep k + 1 candidates, since the query's own row may be among them.
            cutoff = max(0, ring_scores.shape[1] - k - 1)
            is_candidate = (
                ring_scores
                >= np.partition(ring_scores, cutoff, axis=1)[:, cutoff, None]
            )
            is_candidate &= (ring_scores >= thresholds[active, None]) & (
                query_keys[active, None] != self._keys[ring]
            )
            row_ids, col_ids = np.nonzero(is_candidate)
            query_rows = np.append(query_rows, active[row_ids])
            scores = np.append(scores, ring_scores[is_candidate])
            vec_ids = np.append(vec_ids, self._ids[ring][col_ids])

            order = np.lexsort((vec_ids, ~scores, query_rows))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_rows[order], query_rows[order]
            )
            kth_indices = order[(ranks == k - 1) & (scores[order] > _INT64_INFO.min)]
            order = order[ranks < k]
            thresholds[query_rows[kth_indices]] = scores[kth_indices]
            query_rows = query_rows[order]
            vec_ids = vec_ids[order]
            scores = scores[order]
        result_columns = [
            query_keys[query_rows],
            query_ids[query_rows],
            vec_ids,
            scores,
        ]
        return pa.table(result_columns, ["query", "query_id", "vec_id", "score"])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using floats when no partial sum can exceed 2**53."""
    if (
        _squared_norms(queries).max(initial=0) * _squared_norms(vectors).max(initial=0)
        < 2.0**104
    ):
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    products = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(products, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
