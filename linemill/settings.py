"""Spark configuration helpers and a session builder with the library's defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS = "spark.linemill.sliceRows"
BUCKETING_THRESHOLD_BYTES = "spark.linemill.layOutAboveBytes"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Cluster sizes and ``spark.checkpoint.dir`` are left to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column costs more than planning a small job.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative jobs and restarted streams rerun the same generated code; compile it only once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("linemill").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "25000"))


def get_bucketing_threshold_bytes(spark: SparkSession) -> int:
    """Return the size above which a stored table's folder is bucketed by key to avoid shuffles."""
    return int(spark.conf.get(BUCKETING_THRESHOLD_BYTES, str(2**26)))


def with_session_conf(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Bind ``df`` to a cloned session with config overrides, which derived DataFrames inherit."""
    spark = df.sparkSession
    view = f"linemill_{uuid4().hex}"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, str(value))
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session configs inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
