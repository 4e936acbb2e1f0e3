"""Upsample and downsample corpus sources to match their target shares of the word count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linemill.llm.corpus import save_and_check_broadcastable, save_for_join
from linemill.operators.ordered import with_row_number
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.5,
    max_rate: float = 2.0,
) -> DataFrame:
    """Compute the target word count and sampling rate for each source.

    Returns ``source, documents, source_size, target, rate``, with size and target in words.

    A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped
    at ``max_rate`` times its own size; the excess is redistributed to the other sources, or dropped
    once all are capped. ``weights`` is either a mapping from source to weight (default 0) or a
    sequence cycled over the sources in code point order. Null counts as a source and sorts last.
    A source with no words gets target 0 and rate 1, so its rows are kept once and add no words.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or rate may be negative"
        )
    workspace = Workspace(docs.sparkSession, "mix")
    sizes = docs.groupBy("source").agg(
        count("*").alias("documents"),
        F.sum(word_count(col("text"))).alias("source_size"),
    )
    sources = workspace.save(
        _with_source_weights(workspace.save(sizes), weights, workspace)
    )
    word_cap = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _solve_words_per_weight(sources, word_cap, budget), word_cap
    )
    rate = coalesce(try_divide(target, "source_size"), lit(1.0))
    return sources.select(*sizes.columns, target.alias("target"), rate.alias("rate"))


def sample_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each input row as a ``row`` struct with its source's plan and a ``copies`` count.

    The count is the integer part of the rate, plus one if a normalized hash of the seed, ID and
    text is below the fractional part, so sampling is deterministic. Rows with the same ID and text
    are numbered and sampled independently, so sources with many duplicates also meet their targets.
    Sources missing from the plan are dropped.
    """
    join_key = concat_ws("", isnull("source").cast("string"), "source").alias("origin")
    workspace = Workspace(docs.sparkSession, "mix")
    plan = plan.select(join_key, "documents", "source_size", "target", "rate")
    plan, can_broadcast = save_and_check_broadcastable(
        plan, workspace, octet_length("origin")
    )
    df = docs.select(
        struct("*").alias("row"),
        join_key,
        xxhash64("doc_id").alias("id"),
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
    )
    uniform_sample = shiftrightunsigned("ticket", 11) / 2.0**53
    df = _reassign_duplicate_tickets(df, workspace).withColumn("lot", uniform_sample)
    if can_broadcast:
        joined = df.join(broadcast(plan), "origin")
    else:
        hot_keys = find_hot_keys(plan, ["origin"], "documents")
        joined = salted_join(df, plan, ["origin"], "lot", hot=hot_keys)
    copies_expr = "int(floor(rate)) + int(lot < rate - floor(rate)) AS copies"
    return joined.selectExpr("row", "source_size", "target", "rate", copies_expr)


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its count from :func:`sample_copy_counts`, preserving all columns."""
    return sample_copy_counts(docs, plan, seed).selectExpr(
        "inline(array_repeat(row, copies))"
    )


def _reassign_duplicate_tickets(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Rehash all but the first occurrence of each sampling hash (``ticket``).

    Only rows with duplicate IDs are shuffled for numbering.
    """
    dup_ids = save_for_join(
        df.groupBy("id").count().filter("count > 1").select("id"), workspace
    )
    if dup_ids.isEmpty():
        return df
    # The serial column only breaks ties between identical rows, so its values do not matter.
    duplicates = workspace.save(
        df.join(dup_ids, "id", "left_semi").selectExpr(
            "*",
            "xxhash64(string(row)) AS content",
            "monotonically_increasing_id() AS serial",
        )
    )
    numbered = with_row_number(duplicates, ["ticket"], ["content", "serial"], "turn")
    rehashed = numbered.withColumn(
        "ticket", expr("if(turn = 1, ticket, xxhash64(ticket, turn))")
    )
    return df.join(dup_ids, "id", "left_anti").unionByName(rehashed.select(df.columns))


def _with_source_weights(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    workspace: Workspace,
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sizes.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        joined = sizes.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": 0.0})

    # Number sources within sorted partitions so the global window sees only one row per partition.
    sorted_sizes = sizes.orderBy(asc_nulls_last("source"))
    numbered = workspace.save(
        sorted_sizes.withColumn("number", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("part", shiftright("number", _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        numbered.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    weight_index = (
        (col("before") + col("number") % 2**_ROW_BITS) % len(weights)
    ).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return numbered.join(broadcast(offsets), "part").select(
        *sizes.columns, weight.alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, budget: float
) -> float:
    """Solve for the words allocated per unit of weight using the water-filling algorithm.

    Iterates until no additional source reaches its cap, running one aggregation per iteration.
    """
    scale, prev_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= word_cap
        total, allocated, active_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not active_weight or num_capped == prev_capped:
            return scale
        scale = max(scale, (budget * total - allocated) / active_weight)
        prev_capped = num_capped
