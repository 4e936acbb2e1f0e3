"""Helpers for assigning unique keys to corpus rows and joining results back to those rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from linemill.sinks.workspace import Workspace

BROADCAST_BYTES = "spark.linemill.broadcastBytes"

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_HASHED_ROW_BYTES = 96


@dataclass(frozen=True)
class Corpus:
    """A keyed corpus: ``rows`` has the input as struct ``row`` and a unique ``key`` in id order."""

    rows: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, workspace: Workspace) -> "Corpus":
        """Assign unique keys to the documents and compute their total text size in bytes."""
        return cls(
            *assign_row_keys(docs, "doc_id", "text", octet_length("text"), workspace)
        )

    @property
    def texts(self) -> DataFrame:
        """The documents as ``key, doc_id, text``."""
        return self.rows.selectExpr(
            "key", "bigint(row.doc_id) AS doc_id", "row.text AS text"
        )


def assign_row_keys(
    df: DataFrame,
    id_column: str,
    content_column: str,
    size: Column,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    """Return the DataFrame as ``key, row``, along with the sum of ``size``.

    The id is used as the key if it is unique and non-null. Otherwise rows get surrogate keys,
    ordered by id (nulls last) and then by a hash of ``content_column``, and are materialised so
    that retries cannot change the keys. Exact duplicate rows are still distributed across tasks.
    """
    id_stats = df.groupBy(col(id_column).alias("id")).agg(
        count("*").alias("rows"), F.sum(size).alias("size")
    )
    invalid_id_count, total_size = id_stats.selectExpr(
        "count_if(rows > 1 OR id IS NULL)", "sum(size)"
    ).first()
    rows = df.select(struct("*").alias("row"))
    row_id = col("row")[id_column]
    if not invalid_id_count:
        return rows.select(row_id.cast("long").alias("key"), "row"), total_size or 0
    # A sort keeps identical rows in one partition, so add a tiebreaker, saved to survive retries.
    with_tiebreaker = workspace.save(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    row_hash = xxhash64(col("row").cast("string"))
    content_hash = xxhash64(col("row")[content_column])
    sorted_rows = with_tiebreaker.orderBy(
        row_id.asc_nulls_last(), content_hash, row_hash, "serial"
    )
    keyed_rows = workspace.save(
        sorted_rows.select(monotonically_increasing_id().alias("key"), "row")
    )
    workspace.discard(with_tiebreaker)
    return keyed_rows, total_size or 0


def save_and_check_broadcastable(
    df: DataFrame, workspace: Workspace, extra_row_bytes: Column | int = 0
) -> tuple[DataFrame, bool]:
    """Save a DataFrame and check if it fits in ``spark.linemill.broadcastBytes`` (default 64 MB).

    ``extra_row_bytes`` is the size of a row's strings and arrays.
    """
    estimated_bytes = F.sum(lit(_HASHED_ROW_BYTES) + extra_row_bytes)
    saved, metrics = workspace.save_measured(df, weight=estimated_bytes)
    threshold = int(df.sparkSession.conf.get(BROADCAST_BYTES, str(2**26)))
    return saved, (metrics["weight"] or 0) <= threshold


def save_for_join(
    df: DataFrame, workspace: Workspace, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Save a DataFrame to join with the texts, adding a broadcast hint if it is small enough."""
    saved, is_broadcastable = save_and_check_broadcastable(
        df, workspace, extra_row_bytes
    )
    return broadcast(saved) if is_broadcastable else saved
