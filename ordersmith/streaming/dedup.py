"""Dropping broker redeliveries from a message stream.

A redelivery is the same message (same id, same bytes) handed out again, at any later
time. Each id passes once for the life of the checkpoint, so the deduplication state
holds every id seen. ``DISK_STATE`` keeps it in a store on local disk with a bounded cache, so
that memory doesn't grow with it, and saves only what a batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session settings for a stream to start with; its checkpoint remembers the store.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def drop_redeliveries(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """The stream with each ``key`` passed once."""
    return messages.dropDuplicates([key])
