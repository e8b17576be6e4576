"""Window reports kept current while occurrence records land.

Late records are never dropped: a record counts in its window however late it
arrives, so no watermark is used.

* Plain counts use Structured Streaming's own stateful aggregation (state
  store, ``update`` output mode).
* Exact distinct counts are not supported by streaming aggregation. For them
  each micro-batch is reduced to one row per window, source and name, which is
  stored; the summary rows of the windows it touches are then counted anew from
  the stored rows of these windows.

Stored tables only grow: a micro-batch adds files of its own and leaves all
others alone, and readers take each key's row from the newest batch. From time to
time ``merge_files`` gathers what earlier batches stored in few large files. A batch
that is repeated after a failure adds equal rows, which count once. So a stop at
any point loses nothing and repeats nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally import config
from biotally.operators.aggregate import kingdom_measures
from biotally.operators.windows import window_bounds, window_id, window_start_of
from biotally.session import matching_paths, path_exists, read_small_text, write_small_text
from biotally.sinks.versions import Version, newest_version, publish_version

ROWS_PER_TASK = 500_000  # rows that one task groups by name


def tasks_for(rows: DataFrame) -> int:
    """Among how many tasks to deal ``rows``. Spark's own choice goes by compressed
    bytes, of which short rows take few, and so a task could have to hold many millions."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


class KeyedResult:
    """A stored result table whose rows are replaced by key: each batch's
    changed rows go to a folder of that batch, and the newest batch counts."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("append").parquet(f"{self.root}/batch={batch_id}")

    def _rows(self, version: Version) -> DataFrame:
        """All stored rows with their ``batch``: the version's and later ones."""
        schema = f"{self.schema}, batch bigint"
        later = self.spark.read.schema(schema).parquet(self.root).where(F.col("batch") > version.upto)
        return later if version.folder is None else self.spark.read.schema(schema).parquet(version.folder).unionByName(later)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in self.keys])
        return rows.groupBy(*self.keys).agg(F.max_by(values, "batch").alias("newest")).select(*self.keys, "newest.*").select(*rows.columns)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self._newest(self._rows(newest_version(self.spark, self.root))).drop("batch")

    def merge_files(self) -> None:
        """Gather each key's newest row in few large files, beside a running
        query. Its latest batch may still be written, so it stays apart."""
        version, latest = newest_version(self.spark, self.root), latest_batch(self.spark, self.root)
        if latest - 1 > version.upto:
            rows = self._rows(version).where(F.col("batch") < latest)
            publish_version(self.spark, self.root, self._newest(rows), version, latest - 1)


def latest_batch(spark: SparkSession, root: str) -> int:
    """The highest number of the folders ``batch=<number>`` under ``root`` (a glob pattern); -1 without any."""
    return max((int(path.rsplit("=", 1)[1]) for path in matching_paths(spark, f"{root}/batch=*")), default=-1)


class SummaryStore:
    """A stored per-(window, source) summary with exact distinct names,
    merged one batch of landed rows at a time.

    Layout under ``root``, beside merged versions: ``names/day=<n>/batch=<id>`` has a row per window,
    source and name of a batch, with its counts; ``summary`` is a
    :class:`KeyedResult` with a row per window and source. ``wid`` is the epoch
    window number and ``day`` the epoch day in which the window begins.
    """

    MEASURES = ("plant_records", "animal_records", "fungi_records", "total_records")
    NAMES_SCHEMA = ("wid bigint, source string, scientific_name string, plant_records bigint, animal_records bigint, "
                    "fungi_records bigint, total_records bigint, day bigint, batch bigint")
    SUMMARY_SCHEMA = ("wid bigint, source string, plant_records bigint, animal_records bigint, fungi_records bigint, "
                      "unique_species bigint, total_records bigint")

    def __init__(self, spark: SparkSession, root: str, seconds: int = config.WINDOW_SECONDS):
        self.spark, self.root, self.seconds = spark, root.rstrip("/"), seconds
        self.names_root = f"{self.root}/names"
        self.summary = KeyedResult(spark, f"{self.root}/summary", ["wid", "source"], self.SUMMARY_SCHEMA)

    def _fix(self, marker: str, value: str) -> None:
        """Keep ``value`` with the store, or refuse it if another one is kept."""
        kept = read_small_text(self.spark, f"{self.root}/{marker}")
        if kept is None:
            write_small_text(self.spark, f"{self.root}/{marker}", value)
        elif kept != value:
            raise ValueError(f"summary store {self.root} was built with {kept}, not {value}")

    def _names(self, root: str, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.NAMES_SCHEMA).option("basePath", root).parquet(*paths)

    def _stored_names(self, version: Version, days: set[str] | None = None) -> DataFrame:
        """Rows of the folders ``day=<n>`` in ``days`` (by default all): the version's and those of later batches."""
        out = None
        for root in filter(None, (self.names_root, version.folder)):
            folders = [path for path in matching_paths(self.spark, f"{root}/day=*") if days is None or path.rsplit("/", 1)[1] in days]
            if folders:
                rows = self._names(root, folders)
                rows = rows.where(F.col("batch") > version.upto) if root == self.names_root else rows
                out = rows if out is None else out.unionByName(rows)
        return out

    def _per_name(self, rows: DataFrame) -> DataFrame:
        """Counts by window, source and name; a repeated batch counts once."""
        name = ["wid", "source", "scientific_name"]
        once = rows.repartition(tasks_for(rows), *name).groupBy(*name, "batch").agg(*[F.max(m).alias(m) for m in self.MEASURES])
        return once.groupBy(*name).agg(*[F.sum(m).alias(m) for m in self.MEASURES])

    def merge_files(self) -> None:
        """Gather the rows of earlier batches in few large files, beside a
        running query. Its latest batch may still be written, so it stays apart."""
        self.summary.merge_files()
        version, latest = newest_version(self.spark, self.names_root), latest_batch(self.spark, f"{self.names_root}/day=*")
        if latest - 1 > version.upto:
            rows = self._per_name(self._stored_names(version).where(F.col("batch") < latest))
            rows = rows.withColumns({"batch": F.lit(latest - 1).cast("bigint"), "day": self._day()})
            publish_version(self.spark, self.names_root, rows, version, latest - 1, partition_by=["day"])

    def _day(self) -> Column:
        return F.floor(F.col("wid") * self.seconds / F.lit(86400)).cast("bigint")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._fix("_layout", f"seconds={self.seconds}")
        # Dealt by time, with a crowded window spread by name: few files per day, and none too large. Equal
        # names meet in one task this way, which counts them without another exchange.
        (batch.where(F.col("source").isNotNull() & F.col("timestamp").isNotNull())
         .select(window_id("timestamp", self.seconds).alias("wid"), "source", "scientific_name", "kingdom")
         .repartitionByRange(tasks_for(batch), "wid", "scientific_name")
         .groupBy("wid", "source", "scientific_name")
         .agg(*kingdom_measures(), F.count(F.lit(1)).alias("total_records"))
         .withColumn("day", self._day())
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("day", "batch").parquet(self.names_root))
        written = matching_paths(self.spark, f"{self.names_root}/day=*/batch={batch_id}")  # one folder per day
        if not written:
            return
        touched = self._names(self.names_root, written).select("wid").distinct()
        days = {path.rsplit("/", 2)[1] for path in written}
        seen = (self._stored_names(newest_version(self.spark, self.names_root), days).where(F.col("batch") <= batch_id)
                .join(F.broadcast(touched), "wid", "left_semi"))
        self.summary.upsert(self._per_name(seen).groupBy("wid", "source").agg(
            *[F.sum(m).alias(m) for m in self.MEASURES], F.count("scientific_name").alias("unique_species")), batch_id)

    def bind(self, checkpoint: str) -> None:
        """Tie the store to one streaming checkpoint. Micro-batch numbers are
        only meaningful within one checkpoint, so feeding the store from a
        query with another checkpoint is refused rather than merged wrongly."""
        self._fix("_checkpoint", checkpoint)

    def read(self) -> DataFrame:
        """The stored summary: ``window_start, window_end, source,
        plant_records, animal_records, fungi_records, unique_species,
        total_records``."""
        return self.summary.read().select(
            window_start_of(F.col("wid"), self.seconds).alias("window_start"),
            window_start_of(F.col("wid") + 1, self.seconds).alias("window_end"),
            "source", "plant_records", "animal_records", "fungi_records", "unique_species", "total_records")


def started(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def maintain_summary(stream: DataFrame, store: SummaryStore, checkpoint: str, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of an occurrence stream into ``store``."""
    store.bind(checkpoint)
    writer = stream.writeStream.foreachBatch(store.merge).option("checkpointLocation", checkpoint)
    return started(writer, available_now, processing_time)


def maintain_counts(stream: DataFrame, by: Sequence[str], measures, result: KeyedResult, checkpoint: str,
                    duration: str = config.WINDOW, available_now: bool = False,
                    processing_time: str | None = None) -> StreamingQuery:
    """Streaming windowed aggregation (state store, ``update`` mode, no
    watermark) whose changed rows replace their keys in ``result``."""
    grouped = stream.where(F.col("timestamp").isNotNull()).groupBy(F.window("timestamp", duration), *by).agg(*measures)
    counts = grouped.select(*window_bounds(), *[c for c in grouped.columns if c != "window"])
    writer = (counts.writeStream.outputMode("update").foreachBatch(result.upsert)
              .option("checkpointLocation", checkpoint))
    return started(writer, available_now, processing_time)
