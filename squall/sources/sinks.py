"""Writers: station-partitioned datasets with in-place partition upserts,
CSV exports with a fixed header, and GeoJSON point features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squall.sources.storage import in_ranges, materialize, read_or_none

GEOJSON_CRS = "EPSG:7844"

YEAR = "year"
MONTH = "month"
# Names the staging copy of a merge while its partitions are being replaced.
PENDING = "_pending_merge"


def _layout(df: DataFrame, partition: str, year_of: str | None,
            period: str = "year") -> tuple[DataFrame, list[str]]:
    if period not in ("year", "month"):
        raise ValueError(f"unknown period {period!r}")
    parts = [partition]
    if year_of is not None:
        df = df.withColumn(YEAR, F.year(year_of))
        parts.append(YEAR)
        if period == "month":
            df = df.withColumn(MONTH, F.month(year_of))
            parts.append(MONTH)
    return df, parts


def write_dataset(df: DataFrame, path: str, partition: str = "station_id",
                  year_of: str | None = None, period: str = "year", ranged: bool = False) -> None:
    """Parquet partitioned by station, and also by the year of the date
    column ``year_of`` when given (and its month with ``period="month"``,
    which makes merges into a station holding a large share of the rows
    rewrite a month rather than a year). Only the partitions present in
    ``df`` are rewritten (dynamic partition overwrite), so reruns are
    idempotent.

    Rows are range-partitioned on (station, time) before the write: each task
    holds a contiguous run of keys, so it writes files for one or a few
    stations (the file count stays near the task count rather than tasks x
    stations), and a station holding a large share of the rows is split over
    many tasks by time. Within a task rows are sorted by partition and time,
    which the partitioned writer needs anyway and which keeps Parquet min/max
    statistics on time tight for later range reads. With ``ranged`` the rows
    already lie in such ranges and are only sorted."""
    df, parts = _layout(df, partition, year_of, period)
    order = [c for c in ("date", "ts") if c in df.columns]
    laid = (df if ranged else df.repartitionByRange(partition, *order)).sortWithinPartitions(*parts, *order)
    # set on this write alone: a session setting would reach writes of other threads
    laid.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*parts).parquet(path)


def read_dataset(spark: SparkSession, path: str, columns: list[str],
                 stations: list[int] | None = None, partition: str = "station_id",
                 schema: StructType | None = None) -> DataFrame:
    """Loads a dataset written by :func:`write_dataset`, in ``columns`` order;
    a station filter prunes partitions. Given the schema it was written with,
    an empty dataset (no partition folders) reads as an empty table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path).withColumn(partition, F.col(partition).cast("int"))
    if stations is not None:
        df = df.filter(F.col(partition).isin(stations))
    return df.select(*columns)


def finish_merge(spark: SparkSession, path: str, partition: str = "station_id",
                 year_of: str | None = None, period: str = "year") -> None:
    """Completes a merge that stopped while it was replacing partitions: its
    staging copy, named by the note beside the partitions, is written again."""
    note = read_or_none(spark, f"{path}/{PENDING}", "text")
    pending = note.first() if note is not None else None
    if pending:
        write_dataset(spark.read.parquet(pending["value"]), path, partition, year_of, period)


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, key: list[str],
                      order: str | list[str], columns: list[str], staging: str,
                      partition: str = "station_id", year_of: str | None = None,
                      period: str = "year") -> None:
    """Merges ``updates`` into the dataset at ``path``: per key, the row with
    the greatest ``order`` wins, the update on a tie. Only the partitions the
    updates touch are read and rewritten, through a staging copy (a path cannot
    be read and overwritten by one job); the first merge reads nothing and needs
    no copy. Replaying the same updates changes nothing, and a merge that stopped
    half-way is completed by the next one. ``updates`` is a stored table, which
    may hold a key repeatedly.

    The touched partition values are collected to prune the scan of the
    stored table statically; they are bounded by stations x years, not by
    rows. An exact semi join on them follows."""
    finish_merge(spark, path, partition, year_of, period)
    order = [order] if isinstance(order, str) else order
    updates, parts = _layout(updates, partition, year_of, period)
    touched = updates.select(*parts).distinct()
    values = touched.collect()
    both = updates.select(*columns, *parts[1:], F.lit(1).alias("_new"))
    rows = updates.count()
    # the first merge creates the dataset
    stored = read_or_none(spark, path) if values else None
    if stored is not None:
        stored = stored.withColumn(partition, F.col(partition).cast("int"))
        for c in parts:
            stored = stored.filter(F.col(c).isin(sorted({r[c] for r in values})))
        rows += stored.count()
        # the touched keys were collected above, so their size is known
        current = stored.join(F.broadcast(touched), parts, "left_semi")
        both = current.select(*columns, *parts[1:], F.lit(0).alias("_new")).unionByName(both)
    # a key that starts with the partition column is merged in the ranges that the table is written in
    ranged = key[0] == partition
    if ranged:
        both = in_ranges(both, rows, *key)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in [*order, "_new"]])
    merged = both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_new")
    if stored is None:
        write_dataset(merged, path, partition, year_of, period, ranged)
        return
    staged = materialize(merged, staging)
    note = spark.createDataFrame([(staging,)], "value string")
    note.write.mode("overwrite").text(f"{path}/{PENDING}")
    write_dataset(staged, path, partition, year_of, period, ranged)
    note.limit(0).write.mode("overwrite").text(f"{path}/{PENDING}")


CSV_OPTIONS = {"nullValue": "", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None,
               order: list[str] | None = None, mode: str = "errorifexists") -> None:
    """CSV with one header line and a fixed column order; NULL is an empty
    field and timestamps are yyyy-MM-dd HH:mm:ss.

    The export is written in parallel: rows become CSV lines in place, are
    range-partitioned on ``order`` (default: the columns) with the header
    line ranked before every row, and written as text. Part files are named
    by partition index, so the folder's files concatenated in name order are
    one CSV document with a single header line; no task holds the whole
    table."""
    columns = df.columns if columns is None else columns
    order = columns if order is None else order
    line = F.to_csv(F.struct(*[F.col(c) for c in columns]), CSV_OPTIONS)
    rows = df.select(F.lit(1).alias("_h"), *[F.col(c) for c in order], line.alias("value"))
    header = df.sparkSession.createDataFrame([(",".join(columns),)], "value string").select(
        F.lit(0).alias("_h"), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order],
        "value")
    both = header.unionByName(rows)
    keys = ["_h", *order]
    (both.repartitionByRange(*keys).sortWithinPartitions(*keys).select("value")
     .write.mode(mode).text(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a folder written by :func:`export_csv` back into typed rows:
    every line but the header is parsed with ``schema``."""
    header = ",".join(schema.fieldNames())
    lines = spark.read.text(path).filter(F.col("value") != F.lit(header))
    return lines.select(F.from_csv("value", schema.simpleString(), CSV_OPTIONS).alias("r")).select("r.*")


def point_features(df: DataFrame, lon: str = "lon", lat: str = "lat",
                   key: str = "station_id") -> DataFrame:
    """(key, feature): each row as a GeoJSON point feature whose properties
    are every column but the coordinates. NULL properties are kept."""
    props = [c for c in df.columns if c not in (lon, lat)]
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"),
                     F.array(F.col(lon).cast("double"), F.col(lat).cast("double")).alias("coordinates")
                     ).alias("geometry"),
            F.struct(*[F.col(c) for c in props]).alias("properties"),
        ),
        {"ignoreNullFields": "false"},
    )
    return df.select(F.col(key), feature.alias("feature"))


def write_feature_collection(features: DataFrame, path: str, crs: str = GEOJSON_CRS,
                             mode: str = "errorifexists") -> None:
    """One GeoJSON FeatureCollection file naming its CRS: a header line, one
    feature per line in key order and a footer line. A single task writes the
    file, as it is one document, but it streams sorted lines and gathers nothing."""
    head = '{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"%s"}},"features":[' % crs
    key = features.columns[0]
    kind = features.schema[key].dataType
    ends = features.sparkSession.createDataFrame([(0, head), (2, "]}")], "part int, line string").select(
        "part", F.lit(None).cast(kind).alias("key"), "line")
    lines = features.select(F.lit(1).alias("part"), F.col(key).alias("key"), F.col("feature").alias("line")).unionByName(ends)
    laid = lines.repartitionByRange(1, "part", "key").sortWithinPartitions("part", "key", "line")
    # in one partition the id counts the lines, so 1 is the first feature
    comma = (F.col("part") == 1) & (F.col("at") > 1)
    (laid.withColumn("at", F.monotonically_increasing_id())
     .select(F.concat(F.when(comma, F.lit(",")).otherwise(F.lit("")), "line").alias("value"))
     .write.mode(mode).text(path))
