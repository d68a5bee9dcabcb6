"""Readers of the provider's raw delimited files, on small made-up files
written to a fresh folder."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from squall.sources import raw as RAW

MINUTE_LAYOUT = StructType([
    StructField("rectype", StringType()), StructField("stnNum", IntegerType()),
    StructField("year_lst", IntegerType()), StructField("month_lst", IntegerType()),
    StructField("day_lst", IntegerType()), StructField("hour_lst", IntegerType()),
    StructField("minute_lst", IntegerType()), StructField("windgust", DoubleType()),
    StructField("windgustq", StringType()),
])


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_minute_files(spark):
    d = tempfile.mkdtemp(prefix="squall-raw-")
    # made-up minute file: padded fields, the missing token, a short row, and an over-long row
    _write(d, "HD01D_Data_012345_1.txt",
           "hm,Station Number,Year,Month,Day,Hour,Minute,Gust,Quality\n"
           "hm, 12345,2020, 1, 1, 9, 0,  45.5,Y\n"
           "hm, 12345,2020, 1, 1, 9, 1,####,N\n"
           "hm, 12345,2020, 1, 1, 9, 2\n"
           "hm, 12345,2020, 1, 1, 9, 3, 40.0,Y,extra,fields\n")
    _write(d, "notes_1.txt", "not a minute file\n")
    stored = os.path.join(tempfile.mkdtemp(prefix="squall-raw-"), "scan")
    RAW.read_minute_obs(spark, d, MINUTE_LAYOUT).write.parquet(stored)
    good, bad = RAW.split_malformed(spark.read.parquet(stored))
    g = sorted(good.collect(), key=lambda r: r["minute_lst"])
    assert [r["windgust"] for r in g] == [45.5, None]
    assert g[0]["stnNum"] == 12345 and g[0]["file_station"] == 12345 and g[1]["windgustq"] == "N"
    assert g[0]["source_file"].endswith("HD01D_Data_012345_1.txt")
    assert isinstance(g[0]["received_at"], dt.datetime)
    assert bad.count() == 2  # the short and the over-long row


def test_station_lists(spark):
    d = tempfile.mkdtemp(prefix="squall-raw-")
    layout = StructType([StructField("id", StringType()), StructField("stnNum", IntegerType()),
                         StructField("stnName", StringType()), StructField("stnLoc", StringType()),
                         StructField("stnElev", DoubleType())])
    # made-up station list with a title line, padding, a blank number and NA text
    _write(d, "stations.txt", "title line\nst, 12345,ALPHA HILL   ,NA ,  12.5\nst, 12346,BETA   , Site 2,\n")
    rows = sorted(RAW.read_stations(spark, d, layout, skip_first_line=True).collect())
    assert [(r["stnNum"], r["stnName"], r["stnLoc"], r["stnElev"]) for r in rows] == [
        (12345, "ALPHA HILL", "NA", 12.5), (12346, "BETA", "Site 2", None)]
    zero = sorted(RAW.read_stations(spark, d, layout, skip_first_line=True, blank_number=0).collect())
    assert [r["stnElev"] for r in zero] == [12.5, 0.0]


def test_keyed_csv_drops_the_index(spark):
    d = tempfile.mkdtemp(prefix="squall-raw-")
    _write(d, "labels.csv", ",stnNum,date,stormType\n0,12345,2020-01-01,Spike\n1,12346,2020-01-02,Front up\n")
    schema = StructType([StructField("stnNum", IntegerType()), StructField("date", StringType()),
                         StructField("stormType", StringType())])
    rows = sorted(RAW.read_keyed_csv(spark, d, schema).collect())
    assert [tuple(r)[:3] for r in rows] == [(12345, "2020-01-01", "Spike"), (12346, "2020-01-02", "Front up")]


def test_union_keeps_duplicates_and_aligns_names(spark):
    a = spark.createDataFrame([(1, "x")], "station_id int, name string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "name string, station_id int")
    c = spark.createDataFrame([(3,)], "station_id int")
    u = RAW.union_frames([a, b, c])
    assert sorted((r["station_id"], r["name"]) for r in u.collect()) == [
        (1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_daily_files(spark):
    d = tempfile.mkdtemp(prefix="squall-raw-")
    layout = StructType([StructField("id", StringType()), StructField("stnNum", IntegerType()),
                         StructField("YYYY", IntegerType()), StructField("MM", IntegerType()),
                         StructField("DD", IntegerType()), StructField("windgust", DoubleType()),
                         StructField("gusttime", StringType())])
    # made-up daily file: a header, padding, a blank time and a missing gust
    _write(d, "daily.txt", "dc,Station,Year,Month,Day,Gust,Time\n"
                           "dc, 12345,2020, 1, 1,  85,0930\n"
                           "dc, 12345,2020, 1, 2,####,    \n")
    rows = sorted(RAW.read_daily_obs(spark, d, layout).collect())
    assert [(r["DD"], r["windgust"], r["gusttime"]) for r in rows] == [(1, 85.0, "0930"), (2, None, "")]
