"""Readers for a data folder's Parquet tables, which store text files as raw, unparsed lines."""

from pyspark.sql import DataFrame, SparkSession

from linemill import files

SCHEMAS = {
    "title_lines": "page string, file_date date, line string",
    "stop_words": "word string",
    "delimiter_lines": "line string",
    "league_lines": "line string",
    "link_lines": "line_id bigint, file_date date, line string",
    "named_link_lines": "line_id bigint, file_date date, line string",
    "post_lines": "line_id bigint, file_date date, line string",
    "visit_lines": "line_id bigint, file_date date, feed string, line string",
    "documents": "doc_id bigint, text string, lang string",
}

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's size on disk in bytes."""
    return files.total_bytes(spark, f"{data_dir}/{name}.parquet")


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition tables that are too small for a parallel scan."""
    table = read_table(spark, data_dir, name)
    if table_bytes(spark, data_dir, name) > 2 * _ROW_GROUP_BYTES:
        return table
    return table.repartition(spark.sparkContext.defaultParallelism)


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of table ``name``.

    With ``files_per_batch``, a backlog is processed in several micro-batches, oldest files first.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(input_dir)
