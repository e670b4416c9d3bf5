"""How a stream runs: when it reads its input, and where it keeps its state."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams of the session keep their state in RocksDB instead of the executors' memory.

    The counting jobs remember every record id, more than any heap holds. A batch saves what it
    changed, not the whole store, and the store's keys aren't counted, which would take one more
    lookup for each row.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(f"{ROCKSDB}.changelogCheckpointing.enabled", "true")
    spark.conf.set(f"{ROCKSDB}.trackTotalNumberOfRows", "false")


def trigger(every: str | None) -> dict[str, str | bool]:
    """Arguments for a stream writer's ``trigger``.

    Without ``every`` the stream reads what is there and stops. Otherwise it keeps running
    and looks for new files at that interval, such as "10 seconds".
    """
    return {"availableNow": True} if every is None else {"processingTime": every}
