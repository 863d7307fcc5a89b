"""Common interface for starting and resuming streaming jobs and reading their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Late rows must not be dropped, so there is no watermark and state is unbounded. RocksDB keeps it on disk,
# and changelog checkpointing uploads only the changes. Values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for its output table.

    The checkpoint is stored in ``folder`` alongside the job's tables. After a failure, Spark replays the
    uncommitted batch with the same batch ID, and ``store`` overwrites its earlier output for that ID.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '10 seconds', or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not already set.

    A streaming query copies the session config on startup, so the settings are only needed until then.
    """
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
