"""Continuous ingest of minute files with Structured Streaming.

Delivered files land in a folder; a file stream picks them up whole, oldest
first, and each micro-batch is merged into stored, station-partitioned
tables through ``foreachBatch``:

* the clean table: upsert per (station, UTC minute), latest receipt wins, so
  a corrected file delivered months later replaces the rows it covers;
* rejects: rows that cannot be placed in UTC, written per batch id;
* optionally the daily peaks and the storm alerts, recomputed only for the
  station-days the batch touched, from the stored clean table, so a late
  correction can raise, lower or remove a peak or an alert.

Every write is keyed by content or by batch id, so a batch replayed after a
restart (the checkpoint records progress) rewrites identical rows: nothing is
lost or doubled. Alerts keep the batch that first raised them, so an alert is
never raised twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators import clean as CLN
from squall.operators import peaks as PK
from squall.sources import sinks as SK
from squall.sources.storage import materialize, read_or_none

KEY = ["station_id", "date"]
CLEAN_TABLE_COLUMNS = CLN.CLEAN_COLUMNS + ["received_at"]
ALERT_COLUMNS = ["station_id", "date", "first_ts", "first_gust", "max_gust", "minutes_over"]


@dataclass
class IngestPaths:
    """Folders of one continuous ingest: landing input, checkpoint, tables.
    ``period`` is the time partition of the stored clean table under each
    station ("year" or "month"): a merge rewrites the touched periods."""
    landing: str
    root: str
    period: str = "year"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_observations"

    @property
    def rejects(self) -> str:
        return f"{self.root}/observation_rejects"

    @property
    def peaks(self) -> str:
        return f"{self.root}/daily_peaks"

    @property
    def alerts(self) -> str:
        return f"{self.root}/storm_alerts"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/alert_log"

    def staging(self, batch_id: int, name: str) -> str:
        """A new staging folder per attempt at a micro-batch, so a batch
        replayed after a restart never meets its earlier attempt's files."""
        return f"{self.root}/_staging/{name}/batch_{batch_id}/{uuid.uuid4().hex}"


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_or_none(spark, path)
    return None if table is None else table.withColumn("station_id", F.col("station_id").cast("int"))


def storm_alerts(clean: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Station-days whose good gust exceeds the threshold: first minute over
    it, the gust then, the day's maximum and the minutes over."""
    over = clean.filter(F.col("windgust") > threshold)
    return over.groupBy(*KEY).agg(
        F.min_by("windgust", "ts").alias("first_gust"), F.min("ts").alias("first_ts"),
        F.max("windgust").alias("max_gust"), F.count(F.lit(1)).alias("minutes_over"),
    ).select(*ALERT_COLUMNS)


def _refresh_days(spark: SparkSession, paths: IngestPaths, batch_id: int, touched: DataFrame,
                  target: str, compute, columns: list[str]) -> None:
    """Recomputes ``compute`` for the touched station-days from the stored
    clean table and replaces those days in ``target``, keeping the other days
    of the touched stations. A day that no longer qualifies keeps a row with
    ``active`` false, so no partition ever has to be deleted and readers
    simply filter on ``active``."""
    clean = spark.read.parquet(paths.clean).withColumn("station_id", F.col("station_id").cast("int"))
    stations = touched.select("station_id").distinct()
    # touched stations and years are bounded by the network, not by rows:
    # collected, they prune the scan of the clean table to its partitions
    span = touched.select("station_id", F.year("date").alias(SK.YEAR)).distinct().collect()
    clean = clean.filter(F.col("station_id").isin(sorted({r["station_id"] for r in span}))
                         & F.col(SK.YEAR).isin(sorted({r[SK.YEAR] for r in span})))
    rows = clean.join(touched, KEY, "left_semi")
    computed = compute(rows).select(*columns).withColumn("active", F.lit(True))
    fresh = touched.join(computed, KEY, "left").select(
        *columns, F.coalesce(F.col("active"), F.lit(False)).alias("active"))
    current = _table_or_none(spark, target)
    if current is not None:
        keep = current.join(stations, "station_id", "left_semi").join(touched, KEY, "left_anti")
        fresh = keep.select(*columns, "active").unionByName(fresh)
    staged = materialize(fresh, paths.staging(batch_id, target.rsplit("/", 1)[-1]))
    SK.write_dataset(staged, target)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stations: DataFrame,
                  paths: IngestPaths, peaks: bool = False, alerts: bool = False) -> None:
    placed = CLN.place_observations(batch, stations)
    (placed.filter(F.col("reject_reason").isNotNull())
     .select("stnNum", "ts_lst", "source_file", F.col("reject_reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}"))
    # the merge keeps the latest row of each minute, so the batch is not shuffled before it
    updates = materialize(CLN.received_rows(batch, stations), paths.staging(batch_id, "updates"))
    SK.upsert_partitions(spark, paths.clean, updates, ["station_id", "ts_lst"], "received_at",
                         CLEAN_TABLE_COLUMNS, staging=paths.staging(batch_id, "clean"),
                         year_of="date", period=paths.period)
    # stored, its size is known, and Spark need not shuffle the clean table to join it
    touched = materialize(updates.select(*KEY).distinct(), paths.staging(batch_id, "touched"))
    if peaks:
        _refresh_days(spark, paths, batch_id, touched, paths.peaks,
                      lambda rows: PK.daily_peaks(rows), PK.PEAK_COLUMNS)
    if alerts:
        _refresh_days(spark, paths, batch_id, touched, paths.alerts, storm_alerts, ALERT_COLUMNS)
        # Only touched days can raise a new alert. The log of earlier batches
        # says which were raised already; a replayed batch rewrites its own
        # log folder and never counts itself.
        after = (spark.read.parquet(paths.alerts).filter("active")
                 .select(F.col("station_id").cast("int").alias("station_id"), "date")
                 .join(touched, KEY, "left_semi"))
        log = _table_or_none(spark, paths.alert_log)
        if log is not None:
            after = after.join(log.filter(F.col("batch_id") < batch_id).select(*KEY), KEY, "left_anti")
        after.withColumn("raised_in_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{paths.alert_log}/batch_id={batch_id}")


def follow_files(spark: SparkSession, paths: IngestPaths, schema, process: Callable[[DataFrame, int], None],
                 files_per_batch: int, every: str | None) -> StreamingQuery:
    """Hands the files of the landing folder to ``process`` in micro-batches."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False).parquet(paths.landing))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def start_ingest(spark: SparkSession, paths: IngestPaths, schema, stations: DataFrame,
                 peaks: bool = False, alerts: bool = False, files_per_batch: int = 200,
                 every: str | None = "1 minute") -> StreamingQuery:
    """Starts the continuous ingest of the landing folder and returns the
    running query: a micro-batch of at most ``files_per_batch`` files, oldest
    first, every ``every`` (or, with ``every=None``, everything now there,
    then stop). The checkpoint records progress, so a restarted query resumes
    where the last one ended without losing or repeating files."""
    return follow_files(spark, paths, schema, lambda df, bid: process_batch(spark, df, bid, stations, paths, peaks, alerts),
                        files_per_batch, every)


def run_ingest(spark: SparkSession, paths: IngestPaths, schema, stations: DataFrame,
               peaks: bool = False, alerts: bool = False, files_per_batch: int = 200) -> None:
    """Processes every file now in the landing folder, oldest first, at most
    ``files_per_batch`` files per micro-batch, then stops; the checkpoint lets
    a later call resume where this one ended. Each micro-batch costs a few
    jobs whatever its size, so batches of many files amortise them."""
    start_ingest(spark, paths, schema, stations, peaks, alerts, files_per_batch,
                 every=None).awaitTermination()


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return SK.read_dataset(spark, paths.clean, CLN.CLEAN_COLUMNS)


def read_peaks(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    cols = ["station_id", "date", "ts", "windgust"]
    return SK.read_dataset(spark, paths.peaks, cols + ["active"]).filter("active").select(*cols)


def read_alert_log(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every alert raised, with the micro-batch that raised it."""
    return spark.read.parquet(paths.alert_log).select(
        F.col("station_id").cast("int").alias("station_id"), "date", "raised_in_batch")


def read_alerts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return SK.read_dataset(spark, paths.alerts, ALERT_COLUMNS + ["active"]).filter(
        "active").select(*ALERT_COLUMNS)
