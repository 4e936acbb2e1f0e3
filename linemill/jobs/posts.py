"""Per-tag answer statistics report over text files of posts."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, desc, format_string, lit

from linemill import files
from linemill.operators import posts as analyses
from linemill.sinks.outputs import write_report, write_table
from linemill.sources.faults import OnMalformed
from linemill.sources.posts import parse_posts
from linemill.sources.text import read_lines

# Report line format, and the sentinel printed when there are no questions to average.
_LINE = "%s \t %d  %.1f  |  %d  %.1f"
_NO_MEAN = -100.0


def tag_answer_stats(
    spark: SparkSession,
    posts: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    keep_orphan_answers: bool = True,
    require_answer: bool = True,
    table: str | None = None,
) -> None:
    """Write solved and unsolved question counts and mean answer counts per tag, most solved first.

    If ``table`` is given, the typed rows are also written to that path as Parquet.
    """
    files.require_no_input_overlap(spark, output, posts)
    posts_df = parse_posts(read_lines(spark, posts), on_malformed)
    stats_df = analyses.tag_answer_stats(posts_df, keep_orphan_answers, require_answer)
    report_line = format_string(
        _LINE,
        "tag",
        "solved",
        coalesce("avg_answers_solved", lit(_NO_MEAN)),
        "unsolved",
        coalesce("avg_answers_unsolved", lit(_NO_MEAN)),
    )
    stats_df = stats_df.withColumn("report_line", report_line)
    if table:
        files.require_no_input_overlap(spark, table, posts)
        stats_df = write_table(stats_df, table)
    write_report(stats_df, col("report_line"), output, [desc("solved"), "tag"])
