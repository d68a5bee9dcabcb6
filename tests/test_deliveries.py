"""Jobs over delivered text files: their results against reference SQL, malformed
lines, reruns, and the refresh of peaks against a full rebuild."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from squall.operators import clean as CLN
from squall.operators import peaks as PK
from squall.plans import deliveries as D
from squall.plans.delivered_sql import DELIVERED_SQL
from squall.sources import delivered as DL
from squall.sources.tables import Tables
from squall.streaming.delivered import read_delivered, run_delivered
from squall.streaming.ingest import IngestPaths
from tests.compare import assert_same
from tests.conftest import data_dir

LINES = "source_file string, line_no bigint, line string, received_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", sorted(DELIVERED_SQL))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert assert_same(getattr(D, name)(spark, d), DELIVERED_SQL[name], d) > 0


def _lines(spark, files, at="2020-02-01 00:00:00"):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string").withColumn(
        "received_at", F.lit(at).cast("timestamp_ntz"))


def _minute(minute, gust="45.5", station="012345", month="01"):
    """A made-up minute line with only a gust."""
    time = ["2020", month, "01", "09", minute]
    values = [v for m in DL.MINUTE_MEASURES for v in ((gust, "Y") if m == "windgust" else ("####", " "))]
    return ",".join(["hm", station, *time, *time, *values, "1", "#"])


def test_malformed_minute_lines_have_a_reason(spark):
    # made-up file: a good line, then one of each fault
    lines = _lines(spark, {"/in/HD01D_Data_012345_1.txt": [
        "header", _minute("00"), "", "hm,012345", _minute("01", station="012346"), _minute("02", month="13"),
        _minute("03", gust="4x"), _minute("04", gust="-.5"), _minute("05", gust="1.2.3"), _minute("06", gust=" 7 ")]})
    found = {r["line_no"]: r["problem"] for r in DL.checked_lines(lines).collect()}
    assert found == {2: None, 3: "field_count", 4: "field_count", 5: "station", 6: "time", 7: "number", 8: None,
                     9: "number", 10: None}


def test_a_minute_line_is_split_once_for_all_its_fields(spark):
    lines = _lines(spark, {"/in/HD01D_Data_012345_1.txt": ["header", _minute("00")]})
    plan = DL.minute_rows(DL.checked_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_an_ingest_reads_its_lines_checked_and_stored(spark):
    lines = _lines(spark, {"/in/HD01D_Data_012345_1.txt": ["header", _minute("00"), "hm,012345"]})
    plans = []

    def store(checked):
        plans.append(checked._jdf.queryExecution().optimizedPlan().toString())
        return DL.malformed(checked).limit(0)
    root = tempfile.mkdtemp()
    assert D.ingest_new_files(lines, DL.MINUTE, root, store) == 1
    assert len(plans) == 1 and "split(" not in plans[0]
    assert [(r["line_no"], r["reason"]) for r in D.quarantined(spark, root).collect()] == [(3, "field_count")]


def test_minute_lines_are_not_shuffled_before_the_merge(spark, tmp_path, monkeypatch):
    # made-up file and station
    lines = _lines(spark, {"/in/HD01D_Data_012345_1.txt": ["header", _minute("00")]})
    stations = spark.createDataFrame([(12345, "QLD")], "stnNum int, stnState string")
    plans = []
    monkeypatch.setattr(D, "_merge", lambda df, *a, **b: plans.append(df._jdf.queryExecution().optimizedPlan().toString()))
    D.ingest_minute_files(lines, stations, str(tmp_path))
    assert len(plans) == 1 and "Repartition" not in plans[0] and "Window" not in plans[0]


def test_station_lines_keep_commas_and_quotes(spark):
    # made-up station list
    def line(place, end="2020"):
        return f'st,012345,001,ALPHA HILL  ,01/2000,  ,-10.5,140.0,{place},QLD, 1.0,2.0,,2000,{end},99.0,1,1,1,1,1,#'
    lines = _lines(spark, {"/in/HD01D_StnDet_1.txt": [
        line('"Ridge, north side  "'), line('"The ""old"" mast, west"'), line("NA"), line("a,b"), line("x", end="20.5")]})
    rows = DL.station_rows(DL.checked_lines(lines).where("kind = 'stations'")).orderBy("line_no").collect()
    assert [r["location"] for r in rows] == ["Ridge, north side", 'The "old" mast, west', "NA"]
    assert rows[0]["name"] == "ALPHA HILL" and rows[0]["wmo_index"] is None and rows[0]["start_year"] == 2000


def test_other_files_are_counted_but_not_read(spark):
    lines = _lines(spark, {"/in/notes_1.txt": ["made-up", "text"], "/in/HD01D_Data_012345_1.txt": ["header"]})
    rows = {r["kind"]: (r["lines"], r["accepted"], r["quarantined"]) for r in DL.delivery_report(lines).collect()}
    assert rows == {"other": (2, 0, 0), "minute": (0, 0, 0)}


def test_ingest_takes_each_file_once_and_corrections_win(spark):
    root = tempfile.mkdtemp(prefix="squall-deliveries-")
    stations = spark.createDataFrame([(12345, "QLD")], "stnNum bigint, stnState string")
    # made-up deliveries: an unknown station, and later a file that corrects a minute
    first = _lines(spark, {"/in/HD01D_Data_012345_1.txt": ["header", _minute("00"), _minute("01"), "cut"],
                           "/in/HD01D_Data_099999_1.txt": ["header", _minute("00", station="099999")]})
    later = _lines(spark, {"/in/HD01D_Data_012345_2.txt": ["header", _minute("01", gust="50")]}, "2020-03-01 00:00:00")
    assert D.ingest_minute_files(first, stations, root) == 2
    assert D.ingest_minute_files(first, stations, root) == 0
    assert D.ingest_minute_files(first.unionByName(later), stations, root) == 1
    gusts = {r["ts"].minute: r["windgust"] for r in spark.read.parquet(f"{root}/table").collect()}
    assert gusts == {0: 45.5, 1: 50.0}
    assert {(r["line_no"], r["reason"]) for r in D.quarantined(spark, root).collect()} == {
        (4, "field_count"), (2, "unknown_station")}


def test_stream_of_lines_resumes_and_quarantines_once(spark):
    root = tempfile.mkdtemp(prefix="squall-deliveries-")
    paths = IngestPaths(landing=f"{root}/landing", root=root)
    stations = spark.createDataFrame([(12345, "QLD")], "stnNum bigint, stnState string")
    # made-up deliveries: the correction arrives before the file that it corrects
    later = _lines(spark, {"/in/HD01D_Data_012345_2.txt": ["header", _minute("01", gust="50"), "cut"]}, "2020-03-01 00:00:00")
    first = _lines(spark, {"/in/HD01D_Data_012345_1.txt": ["header", _minute("00"), _minute("01")],
                           "/in/HD01D_Data_099999_1.txt": ["header", _minute("00", station="099999")]})
    lists = _lines(spark, {"/in/HD01D_StnDet_1.txt": ["made-up"]})
    for part in (lists, later, first):
        part.coalesce(1).write.mode("append").parquet(paths.landing)
        run_delivered(spark, paths, stations, files_per_batch=1)
    run_delivered(spark, paths, stations)
    assert {r["ts"].minute: r["windgust"] for r in read_delivered(spark, paths).collect()} == {0: 45.5, 1: 50.0}
    assert sorted(r["reason"] for r in spark.read.parquet(paths.rejects).collect()) == ["field_count", "unknown_station"]


def test_no_delivered_lines_give_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="squall-deliveries-")
    none = spark.createDataFrame([], LINES)
    assert D.ingest_station_lists(none, root) == 0
    assert D.stored_table(spark, f"{root}/table", D.STATION_SCHEMA).count() == 0
    assert DL.delivery_report(none).count() == 0


@pytest.mark.parametrize("split", ["2001-03-24 21:30:00", "2014-04-06 22:10:00"])
def test_refreshed_results_equal_a_full_rebuild(spark, split):
    """Rows after a moment near midnight are the delivery; stored and refreshed
    results together equal the results of the whole record."""
    t = Tables(spark, data_dir("sf0.01"))
    record = CLN.clean_observations(t.minute_obs, t.stations).unionByName(D.raw_minute_ingest(spark, data_dir("sf0.01")))
    record = record.dropDuplicates(["station_id", "ts"]).cache()
    at = F.lit(split).cast("timestamp_ntz")
    new = record.where((F.col("ts") >= at) & (F.col("ts") < at + F.expr("INTERVAL 3 HOURS")))
    stored = record.join(new.select("station_id", "ts"), ["station_id", "ts"], "left_anti")
    assert new.count() > 0

    def results(rows):
        found = PK.peak_descriptions(rows, PK.daily_peaks(rows)).select(*D.KEY, *D.RESULT_COLUMNS)
        return {(r["station_id"], r["date"]): tuple(
            round(v, 9) if isinstance(v, float) else v for v in r[2:]) for r in found.collect()}
    refreshed = {(r["station_id"], r["date"]): tuple(round(v, 9) if isinstance(v, float) else v for v in r[2:])
                 for r in D.refresh_results(record, new).collect()}
    assert refreshed
    both = {k: v for k, v in {**results(stored), **refreshed}.items() if v[0] is not None}
    assert both == results(record)


def test_refresh_returns_every_day_with_a_new_good_gust(spark):
    d = data_dir("sf0.01")
    rows = {(r["station_id"], r["date"]): r for r in D.refresh_after_delivery(spark, d).collect()}
    new = D.raw_minute_ingest(spark, d).where("windgust IS NOT NULL").select(*D.KEY).distinct().collect()
    assert {tuple(n) for n in new} <= set(rows)
    assert {r["old_windgust"] is None for r in rows.values()} == {True, False}
