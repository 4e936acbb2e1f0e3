"""Connected components, ignoring link direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linemill.functions.frames import explode_variants
from linemill.operators.graph.edges import edges_with_self_loops
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace


def link_components(adjacency: DataFrame) -> DataFrame:
    """Label each page with its ``component`` (the smallest page id in it) and ``component_size``."""
    workspace = Workspace(adjacency.sparkSession, "components")
    edges = workspace.save(edges_with_self_loops(adjacency, directed=False))
    components = find_connected_components(edges, workspace)
    workspace.discard(edges)
    return label_components(components.toDF("page", "group"), "component")


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, group`` for every endpoint of the materialised ``src, dst`` edges.

    Connected nodes share a group. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node merges into the node with the smallest hash among itself and its neighbours. This
    shrinks the graph by a constant factor, so the number of iterations is logarithmic even for a
    long chain. The mappings are then composed in reverse order to label the original nodes.
    """
    mappings: list[tuple[DataFrame, int]] = []
    while True:
        mapping, metrics = workspace.save_measured(
            _find_min_neighbours(edges, seed=len(mappings)), degree=F.max("degree")
        )
        mappings.append((mapping, metrics["degree"] or 0))
        contracted_edges, metrics = workspace.save_measured(
            _contract_edges(edges, *mappings[-1]), pairs=count("*")
        )
        if len(mappings) > 1:
            workspace.discard(edges)
        edges = contracted_edges
        if not metrics["pairs"]:
            break

    components = mapping.select("node", "group")
    for mapping, max_degree in reversed(mappings[:-1]):
        final_groups = components.toDF("group", "final")
        joined = salted_join(
            mapping, final_groups, ["group"], "node", how="left", largest=max_degree
        )
        components = joined.selectExpr("node", "coalesce(final, group) AS group")
    components = workspace.save(components)
    workspace.discard(edges, *(mapping for mapping, _ in mappings))
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame, max_degree: int) -> DataFrame:
    """Replace each endpoint with its group, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = mapping.toDF(endpoint, f"new_{endpoint}", "degree")
        hot_keys = find_hot_keys(lookup, [endpoint], "degree")
        edges = salted_join(
            edges,
            lookup.drop("degree"),
            [endpoint],
            other_endpoint,
            hot=hot_keys,
            largest=max_degree,
        )
    return (
        edges.filter("new_src != new_dst")
        .selectExpr(
            "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = expr(
        f"if(xxhash64({seed}, src) <= xxhash64({seed}, dst), src, dst)"
    )
    return (
        edges.withColumn("lesser", min_hash_endpoint)
        .select("lesser", explode_variants({"node": col("src")}, {"node": col("dst")}))
        .groupBy("node")
        .agg(
            expr(f"min_by(lesser, xxhash64({seed}, lesser)) AS group"),
            count("*").alias("degree"),
        )
    )


def label_components(members: DataFrame, label_col: str) -> DataFrame:
    """Label each ``page, group`` row with its group's smallest page id (``label_col``) and size."""
    size_col = f"{label_col}_size"
    groups = members.groupBy("group").agg(
        F.min("page").alias(label_col), count("*").alias(size_col)
    )
    hot_keys = find_hot_keys(groups, ["group"], size_col)
    labelled = salted_join(members, groups, ["group"], spread_by="page", hot=hot_keys)
    return labelled.select("page", label_col, size_col)
