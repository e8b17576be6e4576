"""Catalog of provider records, kept current while messages arrive.

Crawls deliver the same records again and again. The catalog has one row per
provider and record id with the latest version's fields. Its state grows with
the number of records, not of messages, and lies in RocksDB on the executors'
disks, so it may exceed their memory. No watermark is used: a late message counts
however late it comes, and what it changes depends on its publish time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally import config
from biotally.operators.extract import decode_messages, extract_fields, subscribe
from biotally.streaming.window_state import KeyedResult, started

CATALOG_KEYS = ["source", "record_id"]
CATALOG_SCHEMA = ("source string, record_id string, deliveries bigint, first_seen timestamp, last_seen timestamp, "
                  "kingdom string, scientific_name string")
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # uploads changes, not all of the state
}


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's settings are as before afterwards."""
    before = {name: spark.conf.get(name, None) for name in ROCKSDB}
    try:
        for name, value in ROCKSDB.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def record_catalog(messages: DataFrame) -> DataFrame:
    """One row per source and record id of provider messages, batch or stream.

    Deliveries are counted, with the first and the last publish time; kingdom
    and name are those of the latest message (then of the highest partition and
    offset) and may be null. Messages without an id are left out.
    """
    decoded = decode_messages(subscribe(messages, config.RECORD_ID_KEYS), keep=["partition", "offset"])
    records = extract_fields(decoded, config.TOLERANT_FIELDS, id_keys=config.RECORD_ID_KEYS).where("record_id is not null")
    latest = F.max_by(F.struct("kingdom", "scientific_name"), F.struct("timestamp", "partition", "offset"))
    return (records.groupBy(*CATALOG_KEYS)
            .agg(F.count("*").alias("deliveries"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 latest.alias("latest"))
            .select(*CATALOG_KEYS, "deliveries", "first_seen", "last_seen", "latest.*"))


def maintain_catalog(messages: DataFrame, result: KeyedResult, checkpoint: str, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Write the catalog rows that each micro-batch changes to ``result``."""
    writer = (record_catalog(messages).writeStream.outputMode("update").foreachBatch(result.upsert)
              .option("checkpointLocation", checkpoint))
    with rocksdb_state(messages.sparkSession):
        return started(writer, available_now, processing_time)
