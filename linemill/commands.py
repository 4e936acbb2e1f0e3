"""Path-based CLI wrappers for the loads, merges, streams, models and queries.

``lines`` and ``delivery`` are paths to Parquet tables of raw lines; side inputs are text files.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from linemill import files
from linemill.jobs import links, loads, merges, ranks, titles
from linemill.learning import attendance, questions
from linemill.operators.posts import current_posts, summarize_threads
from linemill.operators.words import Tokenizer
from linemill.plans import catalog
from linemill.sinks.outputs import write_table
from linemill.sinks.store import Store
from linemill.sources.links import parse_league, parse_links
from linemill.sources.posts import parse_posts
from linemill.sources.tables import read_table_stream
from linemill.sources.text import read_lines
from linemill.sources.visits import parse_visits
from linemill.streaming import links as link_streams
from linemill.streaming import posts as post_streams
from linemill.streaming import titles as title_streams
from linemill.streaming import visits as visit_streams

MERGES = {
    "links": merges.recrawled_links,
    "in_links": merges.in_link_counts,
    "numbered_pages": merges.numbered_pages,
    "post_history": merges.post_history,
    "visits": merges.visit_corrections,
}

# Stream name -> (streaming job, table that defines its input schema).
STREAMS = {
    "word_count": (title_streams.word_count, "title_lines"),
    "orphan_pages": (link_streams.orphan_pages, "link_lines"),
    "popularity_league": (link_streams.popularity_league, "link_lines"),
    "tag_answer_stats": (post_streams.tag_answer_stats, "post_lines"),
    "unanswered_questions": (post_streams.unanswered_questions, "post_lines"),
    "visit_ingest": (visit_streams.ingest, "visit_lines"),
    "hourly_punctuality": (visit_streams.hourly_punctuality, "visit_lines"),
    "visitor_history": (visit_streams.visitor_history, "visit_lines"),
    "daily_visits": (visit_streams.daily_visits, "visit_lines"),
    "visitor_sessions": (visit_streams.visitor_sessions, "visit_lines"),
}

# Model name -> (fit function, score function).
MODELS = {
    "solved_questions": (questions.fit_solved, questions.score_solved),
    "no_shows": (attendance.fit_no_shows, attendance.score_no_shows),
    "minutes_early": (attendance.fit_minutes_early, attendance.score_minutes_early),
}

QueryName = Literal[tuple(catalog.queries())]
MergeName = Literal[tuple(MERGES)]
StreamName = Literal[tuple(STREAMS)]
ModelName = Literal[tuple(MODELS)]


def query(
    spark: SparkSession, name: QueryName, data_dir: str, output: str | None = None
) -> None:
    """Run a catalog query on a data directory and write the result as Parquet or preview it."""
    _show_or_write(catalog.queries()[name](spark, data_dir), output, data_dir)


def load(
    spark: SparkSession,
    kind: Literal["links", "named_links", "posts", "visits"],
    lines: str,
    output: str,
    text: bool = False,
    strict: bool = False,
) -> None:
    """Load raw lines from Parquet or text files into a typed table, quarantining invalid rows."""
    files.require_no_input_overlap(spark, output, lines)
    raw_df = read_lines(spark, lines) if text else spark.read.parquet(lines)
    if kind == "visits":
        loads.load_visits(raw_df, output)
    elif kind == "posts":
        loads.load_posts(raw_df, output, strict)
    else:
        loads.load_links(raw_df, output, kind == "named_links", strict)


def merge(spark: SparkSession, name: MergeName, delivery: str, store: str) -> None:
    """Merge one batch of raw lines into a table store."""
    merges.merge_delivery(spark.read.parquet(delivery), store, MERGES[name])


def export(
    spark: SparkSession, store: str, table: str, output: str | None = None
) -> None:
    """Export the current snapshot of a stored table as plain Parquet, or preview it."""
    _show_or_write(Store(spark, store).read(table), output, store)


def stream(
    spark: SparkSession,
    name: StreamName,
    inbox: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    stop_words: str | None = None,
    delimiters: str | None = None,
    league: str | None = None,
) -> None:
    """Run a streaming job on new files in ``inbox``, once or on a trigger interval."""
    start_stream, table = STREAMS[name]
    side_inputs = {}
    if name == "word_count":
        if not (stop_words and delimiters):
            raise ValueError("word_count needs --stop-words and --delimiters")
        side_inputs["tokenizer"] = _tokenizer(spark, stop_words, delimiters)
    elif name == "popularity_league":
        if not league:
            raise ValueError("popularity_league needs --league")
        side_inputs["league"] = parse_league(read_lines(spark, league))
    lines = read_table_stream(spark, inbox, table, files_per_batch)
    start_stream(lines, folder, every=every, **side_inputs).wait()


def fit(spark: SparkSession, name: ModelName, lines: str, model: str) -> None:
    """Train a model on raw lines and save it."""
    files.require_no_input_overlap(spark, model, lines)
    MODELS[name][0](_model_input(spark, name, lines), model)


def score(
    spark: SparkSession,
    name: ModelName,
    lines: str,
    model: str,
    output: str | None = None,
) -> None:
    """Score raw lines with a saved model."""
    _show_or_write(
        MODELS[name][1](_model_input(spark, name, lines), model), output, lines, model
    )


def count_quarters(
    spark: SparkSession, lines: str, saved: str, stop_words: str, delimiters: str
) -> None:
    """Write title word counts by ``file_date`` quarter, overwriting only quarters in the input."""
    tokenizer = _tokenizer(spark, stop_words, delimiters)
    titles.count_quarters(spark.read.parquet(lines), tokenizer, saved)


def merge_quarters(spark: SparkSession, saved: str, output: str | None = None) -> None:
    """Aggregate saved quarterly word counts into totals."""
    _show_or_write(titles.merge_quarters(spark, saved), output, saved)


def pagerank_summary(spark: SparkSession, run: str, output: str | None = None) -> None:
    """Summarize rank leakage and convergence across the saved iterations of a PageRank run."""
    _show_or_write(ranks.round_summary(spark, run).orderBy("round"), output, run)


def refresh_ranks(
    spark: SparkSession, lines: str, store: str, tolerance: float = 0.01
) -> None:
    """Update stored PageRank values using each page's latest crawl."""
    ranks.refresh_ranks(parse_links(spark.read.parquet(lines)), store, tolerance)


def prune_dead_ends(spark: SparkSession, graph: str, output: str) -> None:
    """Rewrite adjacency text files without dead ends (dangling nodes) to prevent rank leakage."""
    files.require_no_input_overlap(spark, output, graph)
    links.prune_dead_ends(parse_links(read_lines(spark, graph), named=True), output)


def _show_or_write(df: DataFrame, output: str | None, *input_paths: str) -> None:
    if output is None:
        df.show(truncate=60)
    else:
        files.require_no_input_overlap(df.sparkSession, output, *input_paths)
        write_table(df, output)


def _tokenizer(spark: SparkSession, stop_words: str, delimiters: str) -> Tokenizer:
    return Tokenizer.from_side_files(
        read_lines(spark, delimiters), read_lines(spark, stop_words)
    )


def _model_input(spark: SparkSession, name: str, lines: str) -> DataFrame:
    raw_df = spark.read.parquet(lines)
    if name == "solved_questions":
        return summarize_threads(current_posts(parse_posts(raw_df)))
    return parse_visits(raw_df)
