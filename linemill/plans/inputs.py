"""Access to input tables as typed DataFrames, text files or incremental batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_set, lit, trunc

from linemill.functions.strings import tab_separated
from linemill.operators.posts import current_posts
from linemill.operators.words import Tokenizer
from linemill.settings import overridden, get_shuffle_partitions
from linemill.sinks.outputs import write_lines
from linemill.sinks.workspace import Workspace
from linemill.sources.links import parse_league, parse_links
from linemill.sources.posts import parse_posts
from linemill.sources.tables import read_table, table_bytes, read_table_stream
from linemill.sources.visits import parse_visits
from linemill.streaming.runtime import RESULT, StreamingJob

# Exclusive cutoff for the historical data used in initial loads and model training.
HISTORY_END = date(2023, 7, 1)

# Fixed random seed, so that query results are reproducible.
SEED = 42


class DataFolder:
    """Provides access to the tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    def titles(self) -> DataFrame:
        """Read the title lines."""
        return self.table("title_lines")

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer from the delimiter and stop word tables."""
        return Tokenizer.from_side_files(
            self.table("delimiter_lines"), self.table("stop_words")
        )

    def links(self) -> DataFrame:
        """Return the adjacency lists of the graph with integer IDs."""
        return parse_links(self.table("link_lines"))

    def named_links(self) -> DataFrame:
        """Return the adjacency lists of the graph with page names as IDs."""
        return parse_links(self.table("named_link_lines"), named=True)

    def league(self) -> DataFrame:
        """Return the league, the list of tracked pages."""
        return parse_league(self.table("league_lines"))

    def posts(self) -> DataFrame:
        """Parse the post lines, excluding malformed ones."""
        return parse_posts(self.table("post_lines"))

    def current_posts(self) -> DataFrame:
        """Return the latest version of each post."""
        return current_posts(self.posts())

    def visits(self) -> DataFrame:
        """Parse the visitor log into typed columns."""
        return parse_visits(self.table("visit_lines"))

    def new_path(self, name: str) -> str:
        """Return a unique job output path in the shared directory."""
        return Workspace(self.spark, name).new_path("output")

    @contextmanager
    def as_text(self, *names: str, numbered: bool = False) -> Iterator[list[str]]:
        """Export tables to temporary text files, yield their paths, and delete them on exit."""
        workspace = Workspace(self.spark, "text")
        paths = [workspace.new_path(name) for name in names]
        try:
            for name, path in zip(names, paths):
                df = (
                    self.table(name)
                    .withColumnRenamed("word", "line")
                    .dropna(subset="line")
                )
                line = tab_separated("line_id", "line") if numbered else col("line")
                write_lines(df, line, path)
            yield paths
        finally:
            workspace.clear()

    def deliveries(self, name: str) -> list[DataFrame]:
        """Split a table into a historical batch and one batch per later non-empty quarter."""
        lines, day = self.table(name), col("file_date")
        quarters = collect_set(trunc(day, "quarter"))
        starts = sorted(lines.filter(day >= HISTORY_END).agg(quarters).first()[0])
        filters = (
            (day >= start) & (day < add_months(lit(start), 3)) for start in starts
        )
        return [lines.filter(condition) for condition in (day < HISTORY_END, *filters)]

    def replay(
        self,
        name: str,
        start_job: Callable[[DataFrame, str], StreamingJob],
        num_batches: int = 3,
    ) -> DataFrame:
        """Replay a table through a streaming job in ``file_date`` order and return the result.

        The job is started after each batch is written and resumes from its checkpoint, as it
        would under a scheduler.
        """
        lines, day = self.table(name), col("file_date")
        first, last = (
            bound or HISTORY_END for bound in lines.agg(F.min(day), F.max(day)).first()
        )
        interval = timedelta((last - first).days // num_batches + 1)
        # Streaming does not coalesce small partitions; each has a state store to open and commit.
        size_mb = table_bytes(self.spark, self.data_dir, name) // 2**20
        num_partitions = min(get_shuffle_partitions(self.spark), 2 + size_mb)
        workspace = Workspace(self.spark, "stream")
        input_dir = workspace.new_path("inbox")
        job_dir = workspace.new_path("job")
        try:
            for start in (first + i * interval for i in range(num_batches)):
                batch = lines.filter((day >= start) & (day < start + interval))
                batch.write.mode("append").parquet(input_dir)
                with overridden(
                    self.spark, {"spark.sql.shuffle.partitions": num_partitions}
                ):
                    job = start_job(
                        read_table_stream(self.spark, input_dir, name), job_dir
                    )
                tables = job.wait()
        finally:
            workspace.release(input_dir)
        return tables.read(RESULT)
