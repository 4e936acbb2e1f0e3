"""Shared runtime for streaming jobs: storage layout and exactly-once batch processing.

Each job has one directory holding its checkpoints, its :class:`~linemill.sinks.store.Store` and
any side tables. Restarting on the same directory resumes from the checkpoints. ``every`` is a
trigger interval such as ``"5 minutes"``; if omitted, the job processes available data and stops.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemill.settings import overridden
from linemill.sinks.store import Store, Update

# Name of each job's result table.
RESULT = "result"

# State grows with the data, so keep it in RocksDB on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_tables(spark: SparkSession, folder: str) -> Store:
    """Open the tables of the job in ``folder``, as of its last committed batch."""
    return Store(spark, f"{folder}/tables")


@dataclass
class StreamingJob:
    """Manages the streaming queries of a single job."""

    spark: SparkSession
    folder: str
    every: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def update_tables(
        self,
        stream: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, Update], object],
    ) -> "StreamingJob":
        """Start a query that applies each micro-batch to the job's tables exactly once."""
        path = f"{self.folder}/tables"

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            update = Update(batch_df.sparkSession, path)
            if update.is_applied("stream", batch_id):
                # Already committed, but the batch must still run to advance Spark's state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, update)
                update.commit("stream", batch_id)

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(on_batch), "tables"
        )

    def upsert_result(self, totals: DataFrame, *keys: str) -> "StreamingJob":
        """Start a query that upserts an aggregation's updated rows into the result table."""
        return self.update_tables(
            totals,
            "update",
            lambda batch_df, update: update.upsert(RESULT, batch_df, keys),
        )

    def divert(self, stream: DataFrame, name: str) -> "StreamingJob":
        """Start appending rows to the Parquet side table ``folder/name``, exactly once."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(writer, name)

    def wait(self) -> Store:
        """Block until all queries terminate or one fails, and return the job's tables."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return open_tables(self.spark, self.folder)

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> "StreamingJob":
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        try:
            with overridden(self.spark, conf):
                self.queries.append(writer.start())
        except Exception:
            self.stop()
            raise
        return self
