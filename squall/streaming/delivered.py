"""Continuous ingest of delivered text files, as tables of lines, into the clean
table. Repeated minutes are decided by receipt, file and line, so neither the order
of arrival nor the cut into micro-batches changes the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import clean as CLN
from squall.plans.deliveries import CLEAN_SCHEMA, RECEIPT, stored_table, unplaceable
from squall.sources import delivered as DL
from squall.sources import sinks as SK
from squall.sources.storage import materialize
from squall.streaming.ingest import IngestPaths, follow_files

LINE_SCHEMA = "source_file string, line_no bigint, line string, received_at timestamp_ntz"


def process_lines(spark: SparkSession, lines: DataFrame, batch_id: int, stations: DataFrame, paths: IngestPaths) -> None:
    """Merges the good minute lines of a micro-batch into the clean table and
    quarantines the others under the batch's number, so a replay changes nothing."""
    checked = DL.checked_lines(lines).where(F.col("kind") == DL.MINUTE)
    DL.malformed(checked).unionByName(unplaceable(checked, stations)).write.mode("overwrite").parquet(
        f"{paths.rejects}/batch_id={batch_id}")
    rows = CLN.received_rows(DL.minute_rows(checked), stations, receipt=RECEIPT)
    updates = materialize(rows, paths.staging(batch_id, "updates"))
    SK.upsert_partitions(spark, paths.clean, updates, ["station_id", "ts_lst"], list(RECEIPT), rows.columns,
                         staging=paths.staging(batch_id, "clean"), year_of="date", period=paths.period)


def run_delivered(spark: SparkSession, paths: IngestPaths, stations: DataFrame, files_per_batch: int = 200) -> None:
    """Ingests every file now in the landing folder, then stops; a later call
    resumes at the checkpoint."""
    follow_files(spark, paths, LINE_SCHEMA, lambda df, bid: process_lines(spark, df, bid, stations, paths),
                 files_per_batch, every=None).awaitTermination()


def read_delivered(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return stored_table(spark, paths.clean, CLEAN_SCHEMA).select(*CLN.CLEAN_COLUMNS)
