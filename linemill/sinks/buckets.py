"""Bucketed Parquet folders that can be joined on their bucket columns without being shuffled.

Spark tracks bucketing only in its catalog, so each folder is temporarily registered as an external
table while it is written or opened. Dropping that table does not delete the files.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from linemill import files
from linemill.settings import overridden

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

LOOKUPS_PER_TASK = 2_000_000

_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.c\d+', 1))"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on the ``by`` columns, partitioned by ``within``."""

    by: list[str]
    within: list[str]
    count: int

    def write(self, rows: DataFrame, path: str) -> None:
        """Write rows to a new bucketed folder, splitting skewed buckets across tasks."""
        bucketed = rows.withColumn("_bucket", self._bucket_of_row())
        bucketed = bucketed.hint("rebalance", *self.within, "_bucket").drop("_bucket")
        writer = bucketed.write.format("parquet").partitionBy(self.within)
        writer = writer.bucketBy(self.count, self.by)
        with _temp_table_name(rows.sparkSession) as name:
            writer.option("path", _qualify_path(rows.sparkSession, path)).saveAsTable(
                name
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder written with this bucket spec."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.within)})" if self.within else ""
        )
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}
                    CLUSTERED BY ({", ".join(self.by)}) INTO {self.count} BUCKETS
                    LOCATION '{location}'"""
            )
            # The DataFrame outlives the catalog entry, so discover partitions from the file system.
            with overridden(
                spark, {"spark.sql.hive.manageFilesourcePartitions": False}
            ):
                return spark.table(name).select(*schema.names)

    def matching(self, stored: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Semi-join ``stored`` with ``lookup_keys``, reading only the buckets for those keys."""
        bucket_ids, key_count = lookup_keys.agg(
            collect_set(self._bucket_of_row()), F.count("*")
        ).first()
        stored = stored.filter(
            f"{_BUCKET_ID_EXPR} IN ({', '.join(map(str, bucket_ids or [-1]))})"
        )
        num_partitions = max(self.count, math.ceil(key_count / LOOKUPS_PER_TASK))
        if num_partitions > self.count:
            # Repartition the smaller, stored side: it has too few buckets for this many keys.
            stored = stored.repartition(num_partitions, *self.by)
        return stored.join(
            lookup_keys.distinct().repartition(num_partitions, *self.by),
            self.by,
            "semi",
        )

    def _bucket_of_row(self) -> Column:
        return pmod(F.hash(*self.by), lit(self.count))


def _qualify_path(spark: SparkSession, path: str) -> str:
    return files.resolve_path(spark, path)[1].toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"linemill_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
