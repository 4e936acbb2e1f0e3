"""Tokenization, word counts and word frequency reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lead,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    quarter,
    spark_partition_id,
    split,
    transform,
    trunc,
    year,
)

from linemill.functions.frames import explode_variants
from linemill.functions.strings import split_and_trim
from linemill.operators.ordered import with_row_number
from linemill.operators.ranking import top_n, top_per_group, with_rank_stats
from linemill.operators.skew import salted_join
from linemill.settings import get_shuffle_partitions
from linemill.sinks.workspace import Workspace

# Summary statistics of the top counts, in report order.
STATISTICS = ("Mean", "Sum", "Minimum", "Maximum", "Variance")

# Stop word lists up to this size are inlined in the query plan; larger ones use an anti join.
MAX_INLINE_STOP_WORDS = 2_000


@dataclass(frozen=True)
class Tokenizer:
    """Splits text on delimiters, trims and lowercases the tokens, and removes stop words.

    Stop words are not normalized, so an entry containing an uppercase letter never matches.
    """

    delimiters: str
    stop_words: DataFrame

    @classmethod
    def from_side_files(
        cls, delimiter_lines: DataFrame, stop_words: DataFrame
    ) -> "Tokenizer":
        """Build a tokenizer, collecting the distinct characters of ``line`` as its delimiters."""
        characters = (
            delimiter_lines.select(F.explode(split("line", ""))).coalesce(1).distinct()
        )
        return cls(
            "".join(sorted(row[0] for row in characters.collect())),
            stop_words.toDF("word"),
        )

    def tokens(self, text: str) -> Column:
        """Tokenize a text column into an ordered array, including stop words."""
        return transform(
            split_and_trim(text, self.delimiters), lambda token: lower(token)
        )

    def explode(self, rows: DataFrame, *cols: str | Column) -> DataFrame:
        """Explode ``line`` into one ``word`` row per token, keeping ``cols`` and stop words."""
        token = F.explode(split_and_trim("line", self.delimiters)).alias("word")
        # A non-nullable column keeps Spark from inferring filters that would hinder shuffle reuse.
        return rows.select(*cols, token).withColumn(
            "word", lower(coalesce("word", lit("")))
        )

    def drop_stop_words(self, rows: DataFrame) -> DataFrame:
        """Anti-join on ``word`` against the stop words, which Spark broadcasts if small enough."""
        return rows.join(self.stop_words, "word", "anti")

    def words(self, rows: DataFrame, *cols: str | Column) -> DataFrame:
        """Explode ``line`` into one ``word`` row per token, keeping ``cols`` but not stop words."""
        return self.drop_stop_words(self.explode(rows, *cols))


def word_count(titles: DataFrame, tokenizer: Tokenizer, *by: str) -> DataFrame:
    """Count the occurrences of each word as ``word, count``, optionally within ``by`` groups."""
    return tokenizer.drop_stop_words(
        tokenizer.explode(titles, *by).groupBy("word", *by).count()
    )


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent words as ``word, count, position``."""
    return top_n(counts, "count", "word", n)


def top_count_statistics(counts: DataFrame, n: int = 10) -> DataFrame:
    """Compute integer statistics of the top ``n`` counts as ``stat, value, position``.

    Mean and variance are rounded down and divide by ``n`` even if there are fewer counts. The
    variance is computed from the rounded mean. Empty input returns no rows.
    """
    if n < 1:
        raise ValueError(f"n must be positive, but is {n}")
    decimal_count = col("count").cast("decimal(19,0)")
    totals = (
        counts.orderBy(desc("count"))
        .limit(n)
        .agg(
            count("*").alias("kept"),
            F.sum(decimal_count * decimal_count).alias("squares"),
            F.sum("count").alias("Sum"),
            F.min("count").alias("Minimum"),
            F.max("count").alias("Maximum"),
        )
        .filter("kept > 0")
        .withColumn("Mean", expr(f"Sum div {n}"))
    )
    variance_sql = (
        f"(squares - cast(Mean AS decimal(19,0)) * (2 * Sum - kept * Mean)) div {n}"
    )
    stat_rows = (
        {"stat": lit(stat), "value": col(stat), "position": lit(position)}
        for position, stat in enumerate(STATISTICS, 1)
    )
    return totals.withColumn("Variance", expr(variance_sql)).select(
        explode_variants(*stat_rows)
    )


def word_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by descending frequency, with their cumulative share of all occurrences."""
    ranked = with_rank_stats(
        with_row_number(counts, ["count"], ["word"], "tie"), "count"
    )
    ties_below = col("tie") - 1
    occurrences_below = col("sum_below") + ties_below * col("count")
    return ranked.select(
        "word",
        "count",
        (col("rows_total") - col("rows_below") - ties_below).alias("position"),
        ((col("sum_total") - occurrences_below) / col("sum_total")).alias("coverage"),
    )


def rising_words(titles: DataFrame, tokenizer: Tokenizer, n: int = 10) -> DataFrame:
    """Return the top ``n`` trending words per ``file_date`` quarter versus the previous quarter.

    ``expected`` is the word's previous count scaled to this quarter's total word count.
    ``surprise`` is the excess in Poisson standard deviations, so rare words do not dominate.
    """
    with_quarter = titles.withColumn("quarter", trunc("file_date", "quarter"))
    counts = word_count(
        with_quarter.filter("quarter IS NOT NULL"), tokenizer, "quarter"
    )
    lag_window = Window.orderBy(year("quarter") * 4 + quarter("quarter")).rangeBetween(
        -1, -1
    )
    # One row per calendar quarter, so it is safe to sort in one task and to broadcast.
    growth = (
        counts.groupBy("quarter")
        .agg(F.sum("count").alias("words"))
        .select(
            "quarter", (col("words") / F.sum("words").over(lag_window)).alias("growth")
        )
    )
    previous_count = coalesce(
        F.sum("count").over(lag_window.partitionBy("word")), lit(0)
    )
    trending = (
        counts.join(broadcast(growth), "quarter")
        .select(
            "quarter",
            "word",
            "count",
            (previous_count * col("growth")).alias("expected"),
        )
        .filter("count > expected")
        .withColumn("surprise", expr("(count - expected) / sqrt(expected + 1)"))
    )
    return top_per_group(trending, ["quarter"], [desc("surprise"), desc("word")], n)


def word_pairs(
    titles: DataFrame, tokenizer: Tokenizer, min_count: int = 5
) -> DataFrame:
    """Count bigrams and compute ``lift``, the observed count over the count expected by chance."""
    workspace = Workspace(titles.sparkSession, "word-pairs")
    bigram_counts, metrics = workspace.save_measured(
        _extract_bigrams(titles, tokenizer, workspace)
        .groupBy("first_word", "second_word")
        .count(),
        pairs=F.sum("count"),
    )
    first_word_totals = bigram_counts.groupBy("first_word").agg(
        F.sum("count").alias("starts")
    )
    second_word_totals = bigram_counts.groupBy("second_word").agg(
        F.sum("count").alias("ends")
    )
    frequent = bigram_counts.filter(col("count") >= min_count)
    frequent = salted_join(
        frequent, first_word_totals, ["first_word"], spread_by="second_word"
    )
    frequent = salted_join(
        frequent, second_word_totals, ["second_word"], spread_by="first_word"
    )
    marginal_product = col("starts").cast("double") * col("ends")
    lift = col("count") * float(metrics["pairs"] or 0) / marginal_product
    return frequent.select("first_word", "second_word", "count", lift.alias("lift"))


def _extract_bigrams(
    titles: DataFrame, tokenizer: Tokenizer, workspace: Workspace
) -> DataFrame:
    stop_word_rows = tokenizer.stop_words.dropna().take(MAX_INLINE_STOP_WORDS + 1)
    if len(stop_word_rows) <= MAX_INLINE_STOP_WORDS:
        stop_words = [row.word for row in stop_word_rows]
        filtered_tokens = F.filter(
            tokenizer.tokens("line"), lambda word: ~word.isin(stop_words)
        )
        pairs = titles.select(filtered_tokens.alias("words")).selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words))))"
        )
    else:
        lines = workspace.save(
            titles.select("line", monotonically_increasing_id().alias("title"))
        )
        token = posexplode(tokenizer.tokens("line")).alias("at", "word")
        next_word = lead("word").over(Window.partitionBy("title").orderBy("at"))
        pairs = tokenizer.drop_stop_words(lines.select("title", token)).select(
            "word", next_word
        )
    return pairs.toDF("first_word", "second_word").filter(
        col("second_word").isNotNull()
    )


def top_words_per_language(
    documents: DataFrame, tokenizer: Tokenizer, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent words in ``text`` per ``lang``, with document frequencies.

    Each document's words are deduplicated within its row, so only word totals are shuffled.
    """
    all_tokens = {"words": col("words"), "once": lit(False)}
    distinct_tokens = {"words": array_distinct("words"), "once": lit(True)}
    counts = (
        documents.select("lang", tokenizer.tokens("text").alias("words"))
        .select("lang", explode_variants(all_tokens, distinct_tokens))
        .select("lang", "once", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(count_if(~col("once")).alias("count"), count_if("once").alias("doc_count"))
    )
    order_by = [desc("count"), desc("word")]
    top = top_per_group(tokenizer.drop_stop_words(counts), ["lang"], order_by, n)
    return top.select("lang", "word", "count", "doc_count", "place")


def frequent_words(
    titles: DataFrame, tokenizer: Tokenizer, share: float = 0.002
) -> DataFrame:
    """Estimate heavy-hitter word counts in a single pass using a fixed-size sketch.

    Every word with a relative frequency of at least ``share`` is returned, and none below half
    of that. The frequent-items sketch is sized to bound the error at a quarter of ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, but is {share}")
    top_k, size = int(2 / share) + 1, int(20 / share)
    # Merge the per-partition sketches in two stages, so no single task has to merge them all.
    # The second stage groups by a constant key because Spark cannot combine zero sketches.
    merge_key = spark_partition_id() % get_shuffle_partitions(titles.sparkSession)
    return (
        tokenizer.words(titles)
        .groupBy(merge_key)
        .agg(
            expr(f"approx_top_k_accumulate(word, {size}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {size}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(f"approx_top_k_estimate(sketch, {top_k}) AS top", "total")
        .select(inline("top").alias("word", "estimate"), "total")
        .filter(col("estimate") >= col("total") * (0.75 * share))
    )
