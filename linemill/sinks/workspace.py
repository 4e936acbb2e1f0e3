"""Scratch tables in the cluster's shared checkpoint directory.

Writing an intermediate result and reading it back truncates its lineage, protects it from executor
loss, and gives the planner accurate size statistics.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linemill import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="linemill-")


class Workspace:
    """A scratch directory for a single run. It can delete only the paths it created."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._root = f"{get_checkpoint_dir(spark)}/linemill/{prefix}-{uuid4().hex}"
        self._made: list[str] = []
        self._saved: list[tuple[DataFrame, str]] = []

    def new_path(self, name: str) -> str:
        """Allocate a unique path in the workspace."""
        self._made.append(f"{self._root}/{len(self._made):04d}-{name}")
        return self._made[-1]

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table and return a DataFrame that reads it back."""
        path = self.new_path("table")
        rows.write.parquet(path)
        saved = self.spark.read.schema(rows.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def save_measured(
        self, rows: DataFrame, /, **totals: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`save`, but also collect named aggregate metrics in the same pass."""
        observation = Observation()
        metrics = (expr.alias(name) for name, expr in totals.items())
        return self.save(rows.observe(observation, *metrics)), observation.get

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables, ignoring DataFrames not saved by this workspace."""
        for entry in [
            entry for entry in self._saved if any(entry[0] is table for table in tables)
        ]:
            self._saved.remove(entry)
            self.release(entry[1])

    def release(self, path: str) -> None:
        """Delete a path allocated by :meth:`new_path`."""
        if path not in self._made:
            raise ValueError(f"{path} was not made by this workspace")
        self._delete(path)

    def clear(self) -> None:
        """Delete the entire workspace."""
        self._delete(self._root)

    def _delete(self, path: str) -> None:
        fs, hadoop_path = files.resolve_path(self.spark, path)
        fs.delete(hadoop_path, True)
