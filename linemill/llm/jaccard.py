"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Build an inverted index from shingles to documents. Drop single-document posting lists, and merge
   lists with the same documents into one, weighted by its number of shingles.
2. Prune documents whose total list weight is below the required overlap. Group the rest by size and
   posting lists into equivalence classes, each searched once regardless of its document count.
3. Partition the classes into shards of bounded size, co-locating likely matches. Similar classes
   share a list in their prefixes (their rarest lists), so a class probes only those lists' shards.
4. Run DivideSkip in each shard for both local and remote queries. Emit each class's link count and
   just enough edges to preserve the connected components, never all pairs.

Counting links requires every probe from step 3. Deduplication needs only the components, so it
skips probes between classes that are already known to be connected.
"""

import logging
import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linemill.llm.arrays import mix64, offsets_to_segment_ids, run_offsets, segment_sums
from linemill.llm.corpus import Corpus, save_for_join
from linemill.llm.divide_skip import InvertedLists
from linemill.llm.parcels import bucket_bytes, apply_per_duplicate_hash
from linemill.llm.tasks import (
    columns,
    map_texts,
    release_memory_after,
    flatten_struct_lists,
)
from linemill.llm.texts import Texts, Words
from linemill.operators.graph.components import find_connected_components
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace

# A posting takes 16 bytes, and prose averages about six bytes per word.
_POSTING_BYTES_PER_TEXT_BYTE = 3

# Approximate bytes per posting list entry in a shard, and the per-class overhead in entries.
_ENTRY_BYTES = 96
_CLASS_ENTRIES = 128

# Fan-in of the tree that routes first-pass probes between the shards of a posting list.
_TREE_WIDTH = 32

logger = logging.getLogger(__name__)


def similar_documents(
    docs: DataFrame, words: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, n_links`` per row.

    Each document is treated as its set of shingles of ``words`` words, split on ASCII whitespace
    with A to Z lower-cased. A shorter text has one shingle; a null or blank text has none and is
    never linked. Two rows are linked if their Jaccard similarity is at least ``threshold_pct``
    percent. ``component_id`` is the minimum ID in the connected component, and is null only if all
    its IDs are null. Duplicate rows link to each other. Shingles are compared by 64-bit hashes.
    """
    workspace = Workspace(docs.sparkSession, "groups")
    scratch = Workspace(docs.sparkSession, "jaccard")
    clusters = _cluster_near_duplicates(
        Corpus.of(docs, scratch), words, threshold_pct, _find_all_links, scratch
    )
    result = workspace.save(
        clusters.select("doc_id", "n_shingles", "component_id", "n_links")
    )
    scratch.clear()
    return result


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep one row with the minimum ID from each near-duplicate cluster, preserving all columns.

    Clusters are defined as in :func:`similar_documents`, so all null and blank texts are kept.
    """
    workspace = Workspace(docs.sparkSession, "groups")
    scratch = Workspace(docs.sparkSession, "jaccard")
    corpus = Corpus.of(docs, workspace)
    duplicates = _cluster_near_duplicates(
        corpus, words, threshold_pct, _find_spanning_links, scratch
    ).filter("key != first_key")
    duplicates = save_for_join(duplicates.select("key"), workspace)
    scratch.clear()
    return corpus.rows.join(duplicates, "key", "left_anti").select("row.*")


def _cluster_near_duplicates(
    corpus: Corpus,
    words: int,
    threshold_pct: int,
    find_links: Callable[["_Shards"], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Assign rows to clusters. ``n_links`` is exact if ``find_links`` counts each link once."""
    if words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("words must be positive and percent must be from 1 to 100")
    schema = "key long, doc_id long, n_shingles long"
    sizes = workspace.save(
        map_texts(corpus.texts, partial(_set_sizes, words=words), schema)
    )
    candidates = workspace.save(_candidates(corpus, sizes, words, threshold_pct))
    representatives = candidates.groupBy("signature").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    classes, metrics = workspace.save_measured(
        candidates.join(representatives.drop("signature"), "key").withColumnRenamed(
            "key", "node"
        ),
        copies=F.max("copies"),
    )
    class_summaries = _summarize_classes(
        classes,
        find_links(_Shards(classes, threshold_pct, workspace)),
        threshold_pct,
        workspace,
    )
    linked_docs = salted_join(
        candidates.select("key", "signature"),
        class_summaries,
        ["signature"],
        spread_by="key",
        hot=find_hot_keys(classes, ["signature"], "copies"),
        largest=metrics["copies"] or 0,
    )
    return sizes.join(linked_docs, "key", "left").selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(first_key, key) AS first_key",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and the row index of each hash."""
    hashes, offsets = Words.of(Texts.of(batch["text"])).shingles(words)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    row_ids = offsets_to_segment_ids(offsets)
    distinct_indices = run_offsets(hashes, row_ids)[:-1]
    return hashes[distinct_indices], row_ids[distinct_indices]


def _set_sizes(batch: pa.RecordBatch, words: int) -> pa.Table:
    sizes = np.bincount(_shingle_sets(batch, words)[1], minlength=len(batch))
    return pa.table(
        {"key": batch["key"], "doc_id": batch["doc_id"], "n_shingles": sizes}
    )


def _postings(batch: pa.RecordBatch, words: int) -> pa.Table:
    hashes, row_ids = _shingle_sets(batch, words)
    return pa.table({"hash": hashes, "key": batch["key"].take(row_ids)})


def _merge_posting_lists(
    postings: pa.Table, offsets: np.ndarray, crowded: np.ndarray
) -> pa.Table:
    """Merge lists by ID: a hash of the documents if complete, or the shingle hash if split."""
    hashes, keys = columns(postings, "hash", "key")
    list_ids = np.where(
        crowded, hashes[offsets[:-1]], segment_sums(mix64(keys), offsets)
    ).view(np.int64)
    entries = pa.table({"key": keys, "list": np.repeat(list_ids, np.diff(offsets))})
    merged = entries.group_by(["key", "list"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return merged.rename_columns({"count_all": "weight"})


def _candidates(
    corpus: Corpus, sizes: DataFrame, words: int, threshold_pct: int
) -> DataFrame:
    """Return the documents with enough shared shingles to match, with their weighted ``lists``."""
    entries = apply_per_duplicate_hash(
        corpus.texts.drop("doc_id"),
        partial(_postings, words=words),
        _merge_posting_lists,
        "key long, list long, weight long",
        corpus.text_bytes * _POSTING_BYTES_PER_TEXT_BYTE,
    )
    return (
        entries.repartition("key")
        .groupBy("key", "list")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("key")
        .agg(
            F.sum("weight").alias("shared"),
            expr("collect_list(struct(list, weight)) AS lists"),
        )
        .join(sizes, "key")
        .filter(f"100 * shared >= {threshold_pct} * n_shingles")
        .withColumn("lists", sort_array("lists"))
        .withColumn(
            "signature", expr("unhex(sha2(string(struct(n_shingles, lists)), 256))")
        )
    )


def _select_prefix_lists(
    classes: DataFrame, threshold_pct: int, workspace: Workspace
) -> tuple[DataFrame, dict]:
    """Select each class's rarest lists until the remaining weight is below the required overlap.

    The overlap of two classes is bounded by either one's remaining weight from their rarest shared
    list onwards. Each row's ``reach`` is therefore the maximum size of a match first found on that
    list. Also return the skew options for joining on ``list``.
    """
    entries = classes.selectExpr(
        "node",
        "n_shingles",
        "shared",
        f"size(lists) + {_CLASS_ENTRIES} AS load",
        "inline(lists)",
    )
    lengths, metrics = workspace.save_measured(
        entries.groupBy("list").agg(
            count("*").alias("length"), F.min("node").alias("home")
        ),
        longest=F.max("length"),
    )
    skew_options = {
        "hot": find_hot_keys(lengths, ["list"], "length"),
        "largest": metrics["longest"] or 0,
    }
    rarest_first = Window.partitionBy("node").orderBy("length", "list")
    remaining_weight = (
        col("shared") - F.sum("weight").over(rarest_first) + col("weight")
    )
    prefixes = (
        salted_join(entries, lengths, ["list"], "node", **skew_options)
        .withColumn("remaining", remaining_weight)
        .filter(f"length > 1 AND 100 * remaining >= {threshold_pct} * n_shingles")
    )
    reach_expr = (
        f"{100 + threshold_pct} * remaining div {threshold_pct} - n_shingles AS reach"
    )
    return (
        workspace.save(
            prefixes.selectExpr(
                "node", "n_shingles", "load", "list", "home", reach_expr
            )
        ),
        skew_options,
    )


def _with_slices(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add the number of ``slices`` needed for each key's ``load``, and hash rows to a ``slice``."""
    loads = df.groupBy(key).agg(F.sum("load").alias("total"), count("*").alias("rows"))
    slice_counts = loads.select(key, ceil(col("total") / capacity).alias("slices"))
    joined = salted_join(
        df, slice_counts, [key], "node", hot=find_hot_keys(loads, [key], "rows")
    )
    return joined.withColumn("slice", pmod(xxhash64("node", key), "slices"))


class _Shards:
    """Equivalence classes partitioned into ``count`` shards of bounded size.

    ``members`` has columns ``node, load, shard``; ``placed`` has a row per member and prefix list.
    """

    def __init__(self, classes: DataFrame, threshold_pct: int, workspace: Workspace):
        self.work = workspace
        self._percent = threshold_pct
        self._details = classes.select("node", "n_shingles", "copies", "lists")
        self._capacity = max(1, bucket_bytes(workspace.spark) // _ENTRY_BYTES)
        prefixes, self._skew = _select_prefix_lists(classes, threshold_pct, workspace)
        partition_keys, metrics = workspace.save_measured(
            prefixes.groupBy("node", "load").agg(F.min("home").alias("home")),
            load=F.sum("load"),
        )
        self.count = math.ceil((metrics["load"] or 1) / self._capacity)
        shard_id = pmod(xxhash64("home") % self.count + col("slice"), lit(self.count))
        sliced = _with_slices(partition_keys, "home", self._capacity)
        self.members = workspace.save(
            sliced.select("node", "load", shard_id.alias("shard"))
        )
        self.placed = prefixes.join(self.members.drop("load"), "node")

    def on_lists(self, prefixes: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Join on ``list``, salting hot keys to handle skew from long posting lists."""
        return salted_join(prefixes, list_stats, ["list"], "node", **self._skew)

    def leads(
        self, queries: DataFrame, prefixes: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        """Join each query row to the ``target`` shards where its list has size-compatible members.

        ``extra_aggs`` are additional aggregates over that list's members in the target shard.
        """
        shard_stats = prefixes.groupBy("list", col("shard").alias("target")).agg(
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("furthest"),
            *extra_aggs,
        )
        size_filter = "smallest <= reach AND n_shingles <= furthest"
        return self.on_lists(queries, shard_stats).filter(size_filter)

    def answer(self, probes: DataFrame) -> DataFrame:
        """Search for each ``node`` in its ``target`` shards, and save ``node, links, partners``.

        Each shard emits rows for the classes on either side of the matches it finds.
        """
        workspace = self.work
        threshold_pct = self._percent
        probes, metrics = workspace.save_measured(
            probes.selectExpr("node", "load", "target AS shard").distinct(),
            visits=count("*"),
        )
        logger.info("%d visits to %d shards", metrics["visits"], self.count)
        # Replicate hot shards and split their probes across the replicas.
        sliced = _with_slices(probes, "shard", self._capacity)
        probes = workspace.save(sliced.select("node", "shard", "slice"))
        replicas = probes.select("shard", "slice").distinct()
        column_names = ["shard", "slice", *self._details.columns]
        members = self.members.join(self._details, "node")
        indexed = (
            members.join(replicas, "shard").select(column_names).toDF(*column_names)
        )
        queries_df = (
            probes.join(self._details, "node").select(column_names).toDF(*column_names)
        )
        return workspace.save(
            indexed.groupBy("shard", "slice")
            .cogroup(queries_df.groupBy("shard", "slice"))
            .applyInArrow(
                lambda shard, queries: release_memory_after(
                    _search_shard(shard, queries, threshold_pct)
                ),
                "node long, links long, partners array<long>",
            )
        )


def _find_all_links(shards: _Shards) -> DataFrame:
    """Count each link exactly once by probing only a class's own and lower-numbered shards."""
    return shards.answer(
        shards.leads(shards.placed, shards.placed).filter("target <= shard")
    )


def _find_spanning_links(shards: _Shards) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    In the first pass, each class probes its own shard and at most one other, which connects most of
    a near-duplicate cluster regardless of its size. In the second, only the classes outside each
    list's largest component send probes. No link between two components is missed, since at least
    one of its endpoints is outside the largest.
    """
    local_probes = shards.members.withColumn("target", col("shard"))
    if shards.count == 1:
        return shards.answer(local_probes)
    initial_links = shards.answer(
        local_probes.unionByName(_plan_parent_shard_probes(shards))
    )

    group = col("group")
    labelled = shards.placed.join(
        _find_components(initial_links, shards.work), "node", "left"
    )
    labelled = shards.work.save(labelled.withColumn("group", coalesce(group, "node")))
    sizes = labelled.groupBy("list", "group").count()
    largest_groups = sizes.groupBy("list").agg(
        F.max(struct("count", "group"))["group"].alias("host")
    )
    with_largest_group = shards.on_lists(labelled, largest_groups)
    candidate_probes = shards.leads(
        with_largest_group.filter(group != col("host")),
        with_largest_group,
        F.max(group == col("host")).alias("has_host"),
        when(F.min(group) == F.max(group), F.min(group)).alias("sole_group"),
    )
    probe_filter = (
        "target != shard AND has_host OR target < shard AND NOT sole_group <=> group"
    )
    return initial_links.union(shards.answer(candidate_probes.filter(probe_filter)))


def _plan_parent_shard_probes(shards: _Shards) -> DataFrame:
    """Pick at most one ``target`` per class: its shard's parent in a tree over a list's shards.

    The tree balances the probes, which would otherwise all hit the list's first shard.
    """
    roots = shards.work.save(shards.placed.select("list", "shard").distinct())
    levels, span = [], 1
    while span < shards.count:
        span *= _TREE_WIDTH
        sibling_window = Window.partitionBy("list", expr(f"shard div {span}"))
        with_parent = roots.withColumn("target", F.min("shard").over(sibling_window))
        levels.append(with_parent.filter("target != shard"))
        roots = with_parent.filter("target = shard").drop("target")
    probes = shards.placed.join(reduce(DataFrame.union, levels), ["list", "shard"])
    return probes.groupBy("node", "load", "shard").agg(F.min("target").alias("target"))


def _find_components(search_results: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the connected components of the linked classes as ``node, group``."""
    edges = workspace.save(
        search_results.selectExpr("node AS src", "explode(partners) AS dst")
    )
    return find_connected_components(edges, workspace)


def _search_shard(shard: pa.Table, queries: pa.Table, threshold_pct: int) -> pa.Table:
    """Search one shard. A query that belongs to the shard is compared only with earlier members."""
    shard = shard.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies = columns(shard, "node", "n_shingles", "copies")
    entries, offsets = flatten_struct_lists(shard["lists"])
    index = InvertedLists(
        *columns(entries, "list"), offsets_to_segment_ids(offsets), len(nodes)
    )
    positions = {node: i for i, node in enumerate(nodes.tolist())}
    components = np.arange(len(nodes))
    incoming_links = np.zeros(len(nodes), np.int64)

    entries, offsets = flatten_struct_lists(queries["lists"])
    list_ids, weights = columns(entries, "list", "weight")
    query_columns = (
        column.tolist() for column in columns(queries, "node", "n_shingles", "copies")
    )
    results = []
    for node, size, query_copies, start, end in zip(
        *query_columns, offsets[:-1], offsets[1:]
    ):
        min_overlap = -(-threshold_pct * size // 100)
        lower, upper = np.searchsorted(
            sizes, [min_overlap, 100 * size // threshold_pct + 1]
        )
        member_range = range(lower, min(upper, positions.get(node, upper)))
        if not member_range:
            continue
        matches, overlap = index.search(
            list_ids[start:end], weights[start:end], min_overlap, member_range
        )
        matches = matches[
            100 * overlap >= threshold_pct * (size + sizes[matches] - overlap)
        ]
        if not len(matches):
            continue
        incoming_links[matches] += query_copies
        # Members connected by earlier queries share a component; one edge to each root is enough.
        roots = np.unique(components[matches])
        results.append((node, copies[matches].sum(), nodes[roots]))
        merged_roots = (
            np.append(roots, components[positions[node]])
            if node in positions
            else roots
        )
        components[np.isin(components, merged_roots)] = roots[0]

    results += [
        (nodes[i], incoming_links[i], nodes[:0]) for i in np.flatnonzero(incoming_links)
    ]
    schema = pa.schema(
        {"node": pa.int64(), "links": pa.int64(), "partners": pa.list_(pa.int64())}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, result)) for result in results], schema
    )


def _summarize_classes(
    classes: DataFrame,
    search_results: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``signature, n_links, first_key, component_id`` for classes with linked documents."""
    inter_class_links = search_results.groupBy("node").agg(
        F.sum("links").alias("links")
    )
    # Two documents in a class overlap in exactly the shingles they share with any other document.
    intra_class_links = f"if(100 * shared >= {threshold_pct} * (2 * n_shingles - shared), copies - 1, 0)"
    linked_classes = workspace.save(
        classes.join(inter_class_links, "node", "left")
        .join(_find_components(search_results, workspace), "node", "left")
        .selectExpr(
            "signature",
            "node",
            "doc_id",
            "coalesce(group, node) AS group",
            f"coalesce(links, 0) + {intra_class_links} AS n_links",
        )
        .filter("n_links > 0")
    )
    components = linked_classes.groupBy("group").agg(
        F.min("node").alias("first_key"),
        F.min("doc_id").alias("component_id"),
        count("*").alias("classes"),
    )
    hot_keys = find_hot_keys(components, ["group"], "classes")
    labelled = salted_join(linked_classes, components, ["group"], "node", hot=hot_keys)
    return labelled.select("signature", "n_links", "first_key", "component_id")
