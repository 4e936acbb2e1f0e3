"""Word frequency reports over text files of titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, regexp_extract, trunc

from linemill import files
from linemill.functions.strings import tab_separated
from linemill.operators import words
from linemill.sinks.outputs import write_lines, write_report
from linemill.sinks.workspace import Workspace
from linemill.sources.text import read_lines, split_key_value


def word_count(
    spark: SparkSession, titles: str, output: str, stop_words: str, delimiters: str
) -> None:
    """Write a ``word TAB count`` line for every word in the titles."""
    write_counts(count_words(spark, titles, output, stop_words, delimiters), output)


def top_words(
    spark: SparkSession,
    titles: str,
    output: str,
    stop_words: str,
    delimiters: str,
    n: int = 10,
) -> None:
    """Write the ``n`` most frequent words as ``word TAB count``, in ascending count order."""
    write_top_words(
        count_words(spark, titles, output, stop_words, delimiters), output, n
    )


def top_word_stats(
    spark: SparkSession,
    titles: str,
    output: str,
    stop_words: str,
    delimiters: str,
    n: int = 10,
) -> None:
    """Write the mean, sum, minimum, maximum and variance of the top ``n`` word counts."""
    write_top_stats(
        count_words(spark, titles, output, stop_words, delimiters), output, n
    )


def count_words(
    spark: SparkSession, titles: str, output: str, stop_words: str, delimiters: str
) -> DataFrame:
    """Compute ``word, count`` rows from text files, which must all be outside ``output``."""
    files.require_no_input_overlap(spark, output, titles, stop_words, delimiters)
    side_files = read_lines(spark, delimiters), read_lines(spark, stop_words)
    return words.word_count(
        read_lines(spark, titles), words.Tokenizer.from_side_files(*side_files)
    )


def write_counts(counts: DataFrame, output: str) -> None:
    """Write all word counts."""
    write_lines(counts, tab_separated("word", "count"), output)


def write_top_words(counts: DataFrame, output: str, n: int) -> None:
    """Write the top ``n`` word counts."""
    write_report(
        words.top_words(counts, n), tab_separated("word", "count"), output, ["position"]
    )


def write_top_stats(counts: DataFrame, output: str, n: int) -> None:
    """Write summary statistics for the top ``n`` word counts."""
    stats_df = words.top_count_statistics(counts, n)
    write_report(stats_df, tab_separated("stat", "value"), output, ["position"])


def count_quarters(titles: DataFrame, tokenizer: words.Tokenizer, output: str) -> None:
    """Write word counts partitioned by ``file_date`` quarter to ``output/quarter=<first day>``.

    Every quarter present in ``titles`` is overwritten, even if it has no words. Other partitions
    are untouched, so a single quarter can be recomputed on its own.
    """
    workspace = Workspace(titles.sparkSession, "quarters")
    with_quarter_df = titles.withColumn(
        "quarter", trunc("file_date", "quarter").cast("string")
    )
    counts = words.word_count(with_quarter_df, tokenizer, "quarter").hint(
        "rebalance", "quarter"
    )
    counts = workspace.save(counts.sortWithinPartitions("quarter", "word"))
    files.make_dirs(workspace.spark, output)
    for quarter in with_quarter_df.agg(collect_set("quarter")).first()[0]:
        write_counts(
            counts.filter(col("quarter") == quarter), f"{output}/quarter={quarter}"
        )
    workspace.clear()


def merge_quarters(spark: SparkSession, saved: str) -> DataFrame:
    """Aggregate saved counts into each word's total, number of quarters and earliest quarter."""
    quarter = regexp_extract("_metadata.file_path", "quarter=([0-9-]+)/[^/]*$", 1).cast(
        "date"
    )
    lines = spark.read.text(saved).select(
        col("value").alias("line"), quarter.alias("quarter")
    )
    return (
        split_key_value(lines, "word string", "count bigint")
        .groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("quarters"),
            F.min("quarter").alias("first_quarter"),
        )
    )
