"""Streaming word counts over incoming title files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linemill.operators.words import Tokenizer
from linemill.streaming.runtime import StreamingJob


def word_count(
    titles: DataFrame, folder: str, tokenizer: Tokenizer, every: str | None = None
) -> StreamingJob:
    """Maintain each word's running ``count`` and its first and last delivery dates."""
    counts = (
        tokenizer.words(titles, "file_date")
        .groupBy("word")
        .agg(
            count("*").alias("count"),
            F.min("file_date").alias("first_seen"),
            F.max("file_date").alias("last_seen"),
        )
    )
    return StreamingJob(titles.sparkSession, folder, every).upsert_result(
        counts, "word"
    )
