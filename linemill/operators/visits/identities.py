"""Entity resolution for misspelled visitor names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    min_by,
    struct,
)

from linemill.functions.frames import prevent_filter_pushdown
from linemill.functions.strings import trim_and_lower
from linemill.operators.graph.components import find_connected_components
from linemill.operators.ranking import top_n
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace

_NAME_COLUMNS = ("name_last", "name_first")


def visitor_identities(visits: DataFrame) -> DataFrame:
    """Map each name spelling to its identity's most frequent last name and total visit count.

    Two spellings match if they have the same first name, share a visitee, and have last names at
    edit distance 1. An identity is a connected component of the match graph.
    """
    workspace = Workspace(visits.sparkSession, "identities")
    return _resolve_identities(_count_spelling_visits(visits, workspace), workspace)


def top_meetings_by_identity(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent identity-visitee pairs, each with its number of spellings."""
    workspace = Workspace(visits.sparkSession, "identities")
    visit_counts = _count_spelling_visits(visits, workspace)
    pair_label = format_string(
        "%s %s; %s", "identity_last", "name_first", "visitee"
    ).alias("pair")
    pair_counts = (
        salted_join(
            visit_counts,
            _resolve_identities(visit_counts, workspace),
            _NAME_COLUMNS,
            spread_by="visitee",
        )
        .groupBy(pair_label)
        .agg(F.sum("count").alias("count"), count("*").alias("spellings"))
    )
    return top_n(pair_counts, "count", "pair", n)


def _count_spelling_visits(visits: DataFrame, workspace: Workspace) -> DataFrame:
    """Count visits per spelling and visitee, adding the concatenated name as the ``node`` id."""
    normalized = visits.select(
        *(trim_and_lower(column).alias(column) for column in _NAME_COLUMNS), "visitee"
    )
    named_visits = prevent_filter_pushdown(normalized, *_NAME_COLUMNS).filter(
        "name_last != '' AND name_first != ''"
    )
    counts = workspace.save(named_visits.groupBy(*_NAME_COLUMNS, "visitee").count())
    return counts.withColumn("node", concat_ws(",", *_NAME_COLUMNS))


def _resolve_identities(visit_counts: DataFrame, workspace: Workspace) -> DataFrame:
    spellings = visit_counts.groupBy("node", *_NAME_COLUMNS).agg(
        F.sum("count").alias("visits")
    )
    components = find_connected_components(
        workspace.save(_match_spellings(visit_counts)), workspace
    )
    matched, metrics = workspace.save_measured(
        spellings.join(components, "node"), rows=count("*")
    )
    identities = matched.groupBy("group").agg(
        min_by("name_last", struct(-col("visits"), "name_last")).alias("identity_last"),
        F.sum("visits").alias("identity_visits"),
    )
    resolved = salted_join(
        components, identities, ["group"], spread_by="node", largest=metrics["rows"]
    )
    return spellings.join(resolved, "node", "left").select(
        *_NAME_COLUMNS,
        "visits",
        coalesce("identity_last", "name_last").alias("identity_last"),
        coalesce("identity_visits", "visits").alias("identity_visits"),
    )


def _match_spellings(visit_counts: DataFrame) -> DataFrame:
    """Return enough ``src, dst`` edges between matching spellings to connect each identity.

    Each last name is expanded into every prefix/suffix pattern that omits at most one character.
    Two names are at edit distance 1 if and only if they share a pattern, so no pairwise comparison
    is needed: each is linked to the smallest name with that pattern. A pattern matches at most one
    name per omitted character.
    """
    blocking_keys = ["name_first", "visitee"]
    candidate_blocks = (
        visit_counts.groupBy(*blocking_keys)
        .agg(count("*").alias("names"))
        .filter("names > 1")
    )
    hot_keys = find_hot_keys(candidate_blocks, blocking_keys, "names")
    # Shuffle a 128-bit hash of each pattern to keep the cost linear in the length of the name.
    pattern = "name_first, visitee, left(name_last, cut div 2), substr(name_last, (cut + 3) div 2)"
    return (
        salted_join(
            visit_counts,
            candidate_blocks,
            blocking_keys,
            spread_by="name_last",
            hot=hot_keys,
        )
        .withColumn("cut", expr("explode(sequence(0, 2 * length(name_last)))"))
        .selectExpr(
            "node AS src",
            f"xxhash64(1, {pattern}) AS a",
            f"xxhash64(2, {pattern}) AS b",
        )
        .select("src", F.min("src").over(Window.partitionBy("a", "b")).alias("dst"))
        .filter("src != dst")
        .distinct()
    )
