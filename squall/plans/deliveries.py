"""Jobs over newly delivered text files: ingest into stored tables, and the
refresh of daily peaks after a delivery.

An ingest keeps its table, the quarantine of malformed and unplaceable lines, and
a ledger of processed files under one folder. It takes the files whose checksum
the ledger lacks, merges their rows by key, and records the files last. So a run
that stopped is repeated without harm, and a rerun finds no new files."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators import catalogue as CAT
from squall.operators import classify as CL
from squall.operators import clean as CLN
from squall.operators import events as EV
from squall.operators import lineage as LIN
from squall.operators import peaks as PK
from squall.plans.jobs import KEY, Run
from squall.sources import delivered as DL
from squall.sources import sinks as SK
from squall.sources.storage import materialize, read_or_none

# What decides between repeated rows: the latest receipt, then file and line.
RECEIPT = ("received_at", "source_file", "line_no")
RESULT_COLUMNS = ["ts", "windgust", "gustratio", "emergence", "r1", "r2", "category"]


def _fresh(root: str, name: str) -> str:
    return f"{root}/_staging/{name}/{uuid.uuid4().hex}"


def ingest_new_files(lines: DataFrame, kind: str, root: str, store: Callable[[DataFrame], DataFrame]) -> int:
    """Hands the checked lines of files that are not in the ledger of ``root`` to
    ``store``, which writes them and returns the good lines that it set aside.
    Then quarantines those with the malformed lines, and records the files.
    Returns the number of new files."""
    spark = lines.sparkSession
    of_kind = lines.where(DL.file_kind("source_file") == kind)
    files = DL.line_checksums(of_kind)
    ledger = read_or_none(spark, f"{root}/ledger")
    if ledger is not None:
        files = files.join(ledger.select("source_file", "md5"), ["source_file", "md5"], "left_anti")
    files = materialize(files, _fresh(root, "files"))
    n = files.count()
    if n or ledger is None:
        # split and checked once; the table, the quarantine and the unplaceable lines are all read from the stored lines
        checked = materialize(DL.checked_lines(of_kind.join(files.select("source_file"), "source_file", "left_semi")),
                              _fresh(root, "checked"))
        aside = store(checked)
        DL.malformed(checked).unionByName(aside).write.mode("append").parquet(f"{root}/quarantine")
        files.withColumn("processed_at", F.localtimestamp()).write.mode("append").parquet(f"{root}/ledger")
    return n


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Lines that an ingest set aside, with the reason. A run that stopped before
    it recorded its files may have written some twice; each is returned once."""
    return spark.read.parquet(f"{root}/quarantine").dropDuplicates(["source_file", "line_no", "line"])


def _merge(df: DataFrame, root: str, key: list[str], order: list[str], year_of: str | None = None) -> None:
    """Merges rows into the table of ``root``, after storing them once."""
    rows = materialize(df, _fresh(root, "rows"))
    SK.upsert_partitions(df.sparkSession, f"{root}/table", rows, key, order, df.columns,
                         staging=_fresh(root, "merged"), year_of=year_of)


def unplaceable(checked: DataFrame, stations: DataFrame) -> DataFrame:
    """Good minute lines of stations without a register entry or a known offset."""
    rows = DL.minute_rows(checked, "line").select("stnNum", *DL.LST, "source_file", "line_no", "line")
    return CLN.place_observations(rows, stations).where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "line", F.col("reject_reason").alias("reason"))


def ingest_minute_files(lines: DataFrame, stations: DataFrame, root: str) -> int:
    """Merges new minute files into the clean table of ``root``, by station and year."""
    def store(checked: DataFrame) -> DataFrame:
        rows = CLN.received_rows(DL.minute_rows(checked), stations, receipt=RECEIPT)
        _merge(rows, root, ["station_id", "ts_lst"], list(RECEIPT), year_of="date")
        return unplaceable(checked, stations)
    return ingest_new_files(lines, DL.MINUTE, root, store)


def _none_aside(checked: DataFrame) -> DataFrame:
    return DL.malformed(checked).limit(0)


def ingest_station_lists(lines: DataFrame, root: str) -> int:
    """Merges new station lists into the station table of ``root``, a row per line."""
    def store(checked: DataFrame) -> DataFrame:
        _merge(DL.station_rows(checked), root, ["source_file", "line_no"], ["received_at"])
        return _none_aside(checked)
    return ingest_new_files(lines, DL.STATIONS, root, store)


def ingest_daily_files(lines: DataFrame, root: str) -> int:
    """Merges new daily files into the daily reports of ``root``: the latest line
    of each station and date, with or without a gust time."""
    def store(checked: DataFrame) -> DataFrame:
        rows = CLN.latest_copy(DL.daily_rows(checked), ["stnNum", "date"], RECEIPT)
        _merge(rows.withColumn("station_id", F.col("stnNum")), root, KEY, list(RECEIPT))
        return _none_aside(checked)
    return ingest_new_files(lines, DL.DAILY, root, store)


CLEAN_SCHEMA = (f"station_id int, ts timestamp_ntz, date date, ts_lst timestamp_ntz, state string, "
                f"{', '.join(f'{m} double' for m in K.MEASURES)}, rh double, source_file string, received_at timestamp_ntz")
STATION_SCHEMA = ("source_file string, line_no bigint, station_id int, name string, location string, state string, "
                  "lat double, lon double, elevation double, wmo_index int, start_year int, end_year int, pct_complete double")
DAILY_SCHEMA = (f"stnNum int, YYYY int, MM int, DD int, date date, windgust double, gusttime string, "
                f"{', '.join(f'{c}Wx{s} string' for c in ('Present', 'Past') for s in DL.SLOTS)}, "
                "thunder string, hail string, duststorm string, station_id int")


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that an ingest wrote; it may still be empty."""
    shape = spark.createDataFrame([], schema).schema
    return SK.read_dataset(spark, path, shape.fieldNames(), schema=shape)


# ---------------------------------------------------------------- queries

def _root(r: Run, name: str) -> str:
    return f"{r.dir}/deliveries/{name}"


def _ingested(r: Run) -> DataFrame:
    """The rows of the minute files that :func:`_minutes` has taken in."""
    return stored_table(r.spark, f"{_root(r, 'minute')}/table", CLEAN_SCHEMA)


def _minutes(r: Run) -> DataFrame:
    with r._lock:
        ingest_minute_files(r.t.raw_lines, r.t.stations, _root(r, "minute"))
    return _ingested(r)


def raw_minute_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delivered minute files as clean observations, one row per station and UTC minute."""
    return _minutes(Run.open(spark, data_dir, work_dir, "raw_minute_ingest")).select(*CLN.CLEAN_COLUMNS)


def raw_station_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delivered station lists as one typed table, also written as GeoJSON points."""
    r = Run.open(spark, data_dir, work_dir, "raw_station_ingest")
    with r._lock:
        ingest_station_lists(r.t.raw_lines, _root(r, "stations"))
    table = stored_table(spark, f"{_root(r, 'stations')}/table", STATION_SCHEMA)
    SK.write_feature_collection(SK.point_features(table), f"{r.output('raw_station_ingest')}/stations.geojson")
    return table


def raw_daily_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delivered daily files as reports at the UTC minute of the day's peak gust,
    with weather codes decoded."""
    r = Run.open(spark, data_dir, work_dir, "raw_daily_ingest")
    with r._lock:
        ingest_daily_files(r.t.raw_lines, _root(r, "daily"))
    daily = stored_table(spark, f"{_root(r, 'daily')}/table", DAILY_SCHEMA).drop("station_id")
    return CAT.decoded_daily_weather(daily, r.t.stations, r.t.weather_codes, keep=("date", "windgust")).select(
        *KEY, "ts", "peak_lst", "windgust", "present_weather", "past_weather", "thunder", "hail", "duststorm")


def raw_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file with its kind, checksum, and accepted and quarantined lines."""
    return DL.delivery_report(Run.open(spark, data_dir, job="raw_delivery_report").t.raw_lines)


# ---------------------------------------------------------------- refresh

def days_around(new: DataFrame, minutes: int) -> DataFrame:
    """Station-days with new rows, and the days beside them: ``own`` marks the
    first, ``before`` and ``after`` are the nearest new minutes of the neighbouring days."""
    spans = new.groupBy(*KEY).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")

    def day(date, own, before, after):
        return F.struct(date.alias("date"), F.lit(own).alias("own"), before.alias("before"), after.alias("after"))
    near_start = F.to_date(F.timestamp_add("MINUTE", F.lit(-minutes), "first")) < F.col("date")
    near_end = F.to_date(F.timestamp_add("MINUTE", F.lit(minutes), "last")) > F.col("date")
    days = F.array(day(F.col("date"), True, none, none),
                   F.when(near_start, day(F.date_sub("date", 1), False, none, F.col("first"))),
                   F.when(near_end, day(F.date_add("date", 1), False, F.col("last"), none)))
    each = spans.select("station_id", F.explode(days).alias("d")).where("d IS NOT NULL").select("station_id", "d.*")
    return each.groupBy(*KEY).agg(F.max("own").alias("own"), F.max("before").alias("before"), F.min("after").alias("after"))


def touched_peaks(record: DataFrame, new: DataFrame, minutes: int = K.RATIO_HALF_WIDTH) -> tuple[DataFrame, DataFrame]:
    """The station-days whose results new rows can have changed, and their peaks in
    the refreshed ``record``: days with a new row, and peaks within ``minutes`` of one."""
    days = days_around(new, minutes)
    peaks = PK.daily_peaks(record.join(days.select(*KEY), KEY, "left_semi"))

    def near(other):
        return F.coalesce(F.abs(F.timestamp_diff("MINUTE", F.col(other), F.col("ts"))) <= minutes, F.lit(False))
    touched = days.join(peaks.select(*KEY, "ts"), KEY, "left").where(F.col("own") | near("before") | near("after"))
    return touched.select(*KEY), peaks.join(touched.select(*KEY), KEY, "left_semi")


def refresh_results(record: DataFrame, new: DataFrame, minutes: int = K.RATIO_HALF_WIDTH) -> DataFrame:
    """Daily-peak results of the days of :func:`touched_peaks`. A day with new rows
    but no good gust has a row without ``ts``."""
    touched, changed = touched_peaks(record, new, minutes)
    described = PK.peak_descriptions(record, changed).select(*KEY, *RESULT_COLUMNS)
    return touched.join(described, KEY, "left")


def refreshed_record(r: Run) -> DataFrame:
    """The clean table with the delivered minute files merged in, stored once per Run
    beside the table they were merged into."""
    with r._lock:
        if "refreshed_record" not in r._built:
            path = f"{_root(r, 'record')}/{uuid.uuid4().hex}"
            # already stored in ranges of station and time
            SK.write_dataset(r.received, path, year_of="date", ranged=True)
            SK.upsert_partitions(r.spark, path, _minutes(r), ["station_id", "ts"], "received_at",
                                 [*CLN.CLEAN_COLUMNS, "received_at"], staging=_fresh(_root(r, "record"), "merged"), year_of="date")
            r._built["refreshed_record"] = SK.read_dataset(r.spark, path, CLN.CLEAN_COLUMNS, schema=r.received.schema)
        return r._built["refreshed_record"]


def event_lineage(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The delivered files behind every daily peak of the refreshed record."""
    record = refreshed_record(Run.open(spark, data_dir, work_dir, "event_lineage"))
    return LIN.peak_files(record, PK.daily_peaks(record))


def refresh_after_delivery(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merges the delivered minute files into a stored record and replaces the stored
    results of the station-days that they change; returns those, with the old peak."""
    r = Run.open(spark, data_dir, work_dir, "refresh_after_delivery")
    root = r.output("refresh_after_delivery")
    stamp = F.localtimestamp().alias("refreshed_at")
    results = [*KEY, *RESULT_COLUMNS, "refreshed_at"]
    SK.write_dataset(r.descriptions.select(*KEY, *RESULT_COLUMNS, stamp), f"{root}/results", year_of="date")
    changed = materialize(refresh_results(refreshed_record(r), _ingested(r)).select("*", stamp), _fresh(root, "changed"))
    SK.upsert_partitions(spark, f"{root}/results", changed, KEY, "refreshed_at", results,
                         staging=_fresh(root, "results"), year_of="date")
    old = r.peaks.select(*KEY, F.col("windgust").alias("old_windgust"))
    return changed.where("ts IS NOT NULL").join(old, KEY, "left").select(*KEY, *RESULT_COLUMNS, "old_windgust")


def storm_types_of(r: Run, windows: DataFrame) -> DataFrame:
    """(station_id, date, storm_type) of the events in ``windows``, the rows around
    their peaks, by the classifier that typed the published catalogue."""
    if r.class_source == "labels":
        return r.classes
    complete = EV.complete_events(EV.series_of_candidates(EV.windows_of_events(windows)))
    if r.model is None:
        return complete.select(*KEY, F.lit(None).cast("string").alias("storm_type")).limit(0)
    return CL.decision_scores(r.model, EV.event_tensors(complete)).select(*KEY, "storm_type")


STORED_CATALOGUE = ["date", *CAT.CATALOGUE_NAMES, "change", "changed_at"]


def publish_catalogue(catalogue: DataFrame, path: str) -> None:
    """Stores a catalogue by station and year, for :func:`update_catalogue`."""
    SK.write_dataset(catalogue.select(
        F.to_date("datetimeUTC").alias("date"), *CAT.CATALOGUE_NAMES, F.lit("added").alias("change"),
        F.localtimestamp().alias("changed_at")), path, "stnNum", year_of="date")


def stored_catalogue(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored catalogue in the published columns, without withdrawn rows."""
    shape = like.select(F.to_date("datetimeUTC").alias("date"), *CAT.CATALOGUE_NAMES, F.lit("").alias("change"),
                        F.localtimestamp().alias("changed_at")).schema
    rows = SK.read_dataset(spark, path, STORED_CATALOGUE, partition="stnNum", schema=shape)
    return rows.where("change <> 'removed'").select(*CAT.CATALOGUE_NAMES)


def update_catalogue(path: str, days: DataFrame, updated: DataFrame, root: str) -> DataFrame:
    """Brings the stored catalogue at ``path`` to the state ``updated`` on the given
    station-days and returns the changes, which are also a table of their own under
    ``root``. Withdrawn rows stay in the store, marked as removed. A rerun finds no
    changes."""
    spark = updated.sparkSession
    on_days = [F.col("stnNum") == F.col("station_id"), F.to_date("datetimeUTC") == F.col("date")]
    before = stored_catalogue(spark, path, updated).join(days.select(*KEY), on_days, "left_semi")
    changes = materialize(CAT.catalogue_changes(before, updated), _fresh(root, "changes"))
    SK.upsert_partitions(spark, path, changes.withColumn("changed_at", F.localtimestamp()), ["stnNum", "date"], "changed_at",
                         STORED_CATALOGUE, staging=_fresh(root, "catalogue"), partition="stnNum", year_of="date")
    return changes


def catalogue_update(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     class_source: str = "predictions") -> DataFrame:
    """Brings the published storm catalogue up to date after the delivered minute
    files, and returns every row added, changed or withdrawn. Only station-days near
    a new row are described and typed again, by the classifier that typed the others."""
    r = Run.open(spark, data_dir, work_dir, "catalogue_update", class_source)
    root = r.output("catalogue_update")
    publish_catalogue(r.catalogue, f"{root}/storm_catalogue")
    record = refreshed_record(r)
    days, peaks = (materialize(t, _fresh(root, "touched")) for t in touched_peaks(record, _ingested(r)))
    radius = max(K.EVENT_HALF_WIDTH, K.RATIO_HALF_WIDTH)
    windows = materialize(PK.peak_windows(record, peaks, radius, radius, PK.WINDOW_COLUMNS), _fresh(root, "windows"))
    updated = CAT.storm_catalogue(PK.describe_windows(windows, peaks), storm_types_of(r, windows))
    return update_catalogue(f"{root}/storm_catalogue", days, updated, root)
