"""Text analysis queries on titles and documents."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.titles import count_quarters, merge_quarters
from linemill.operators import titles, words
from linemill.plans.inputs import DataFolder
from linemill.sinks.outputs import write_table
from linemill.sources.tables import read_table_parallel


def merge_saved_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save quarterly word counts, then merge them into totals without rescanning the titles."""
    data = DataFolder(spark, data_dir)
    counts_path = data.new_path("quarterly-counts")
    count_quarters(data.titles(), data.tokenizer(), counts_path)
    return merge_quarters(spark, counts_path)


def word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all title words by frequency, with their cumulative share of all occurrences."""
    data = DataFolder(spark, data_dir)
    return words.word_coverage(words.word_count(data.titles(), data.tokenizer()))


def rising_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten trending title words versus the previous quarter."""
    data = DataFolder(spark, data_dir)
    return words.rising_words(data.titles(), data.tokenizer())


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent title bigrams with their counts and lift."""
    data = DataFolder(spark, data_dir)
    return words.word_pairs(data.titles(), data.tokenizer())


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per language in the long-form documents."""
    documents = read_table_parallel(spark, data_dir, "documents")
    return words.top_words_per_language(
        documents, DataFolder(spark, data_dir).tokenizer()
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words with at least 0.2% frequency, using a sketch instead of exact counts."""
    data = DataFolder(spark, data_dir)
    return words.frequent_words(data.titles(), data.tokenizer())


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an inverted index from each title word to its ten most linked pages."""
    data = DataFolder(spark, data_dir)
    index = titles.search_index(data.titles(), data.links(), data.tokenizer())
    return write_table(index, data.new_path("search-index"))


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a well-linked page with a similar title as a link source for each orphan page."""
    data = DataFolder(spark, data_dir)
    return titles.orphan_link_suggestions(data.titles(), data.links(), data.tokenizer())
