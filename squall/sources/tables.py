"""Readers for the project's Parquet tables.

Each table sits in a data folder as ``<name>.parquet``. Readers only scan;
column pruning and filter pushdown happen in the Parquet source when the
plans above them select and filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "minute_obs", "stations", "hq_stations", "storm_labels", "daily_reports",
    "weather_codes", "deliveries", "ingest_ledger", "event_archive", "raw_lines", "kernel_bank",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
