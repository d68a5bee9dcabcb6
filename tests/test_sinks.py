"""Writers and the ingest ledger: exact round trips through fresh folders."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from squall.sources import sinks as SK
from squall.sources.features import read_features
from tests.conftest import data_dir

# made-up station rows for the round trips
ROWS = [
    (3, "Alpha, North", dt.datetime(2020, 1, 1, 0, 5), 1.5, 150.25, -33.5),
    (1, None, dt.datetime(2021, 6, 30, 23, 59), None, 151.0, -34.25),
    (2, 'Quote "B"', None, -0.0, 149.75, -35.0),
]
SCHEMA = "station_id int, name string, ts timestamp_ntz, value double, lon double, lat double"


def test_csv_export_has_one_header_and_reads_back(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="squall-csv-"), "out.csv")
    SK.export_csv(df, path, order=["station_id"])
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    text = "".join(open(p).read() for p in parts).splitlines()
    assert text[0] == "station_id,name,ts,value,lon,lat"
    assert sum(1 for line in text if line == text[0]) == 1 and len(text) == 4
    assert text[1].startswith("1,,2021-06-30 23:59:00,,")
    back = SK.read_csv_export(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_geojson_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("ts")
    feats = SK.point_features(df)
    path = os.path.join(tempfile.mkdtemp(prefix="squall-geo-"), "stations.geojson")
    SK.write_feature_collection(feats, path)
    doc = json.loads("".join(open(p).read() for p in sorted(glob.glob(os.path.join(path, "part-*")))))
    assert doc["crs"]["properties"]["name"] == "EPSG:7844"
    assert [f["properties"]["station_id"] for f in doc["features"]] == [1, 2, 3]
    assert doc["features"][0]["geometry"] == {"type": "Point", "coordinates": [151.0, -34.25]}
    back = read_features(spark, path, "station_id int, name string, value double").select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())
    one = json.loads(feats.filter("station_id = 2").first()["feature"])
    assert one["properties"] == {"station_id": 2, "name": 'Quote "B"', "value": -0.0}


@pytest.mark.parametrize("period", ["year", "month"])
def test_upsert_is_idempotent(spark, period):
    root = tempfile.mkdtemp(prefix="squall-upsert-")
    path = os.path.join(root, "table")
    base = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 0, 0), dt.date(2020, 1, 1), 10.0, dt.datetime(2020, 2, 1)),
         (1, dt.datetime(2021, 1, 1, 0, 0), dt.date(2021, 1, 1), 11.0, dt.datetime(2021, 2, 1))],
        "station_id int, ts timestamp_ntz, date date, v double, received_at timestamp_ntz")
    SK.write_dataset(base, path, year_of="date", period=period)
    late = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 0, 0), dt.date(2020, 1, 1), 12.0, dt.datetime(2020, 6, 1)),
         (2, dt.datetime(2020, 1, 1, 0, 0), dt.date(2020, 1, 1), 13.0, dt.datetime(2020, 6, 1))],
        base.schema)
    cols = base.columns
    untouched = os.path.join(path, "station_id=1", "year=2021", *(["month=1"] if period == "month" else []),
                             "*.parquet")
    before = sorted(glob.glob(untouched))
    for i in range(2):  # the second merge replays the first
        SK.upsert_partitions(spark, path, late, ["station_id", "ts"], "received_at", cols,
                             staging=os.path.join(root, f"staging{i}"), year_of="date",
                             period=period)
        got = sorted((r["station_id"], r["ts"].year, r["v"])
                     for r in SK.read_dataset(spark, path, cols).collect())
        assert got == [(1, 2020, 12.0), (1, 2021, 11.0), (2, 2020, 13.0)]
    # the untouched station-year keeps its original file
    assert sorted(glob.glob(untouched)) == before and len(before) == 1


def test_next_merge_completes_one_that_stopped(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="squall-merge-")
    path = f"{root}/table"

    def merge(rows, name):
        df = spark.createDataFrame(rows, "station_id int, day int, v int")
        SK.upsert_partitions(spark, path, df, ["station_id", "day"], "v", df.columns, staging=f"{root}/{name}")
    merge([(1, 1, 10), (1, 2, 10), (2, 1, 10)], "first")
    write = SK.write_dataset

    def stop(df, *args):
        # as if the job had stopped after it deleted the partition it replaces
        os.rename(f"{path}/station_id=1", f"{root}/lost")
        raise RuntimeError("made-up stop")
    monkeypatch.setattr(SK, "write_dataset", stop)
    with pytest.raises(RuntimeError):
        merge([(1, 2, 20)], "stopped")
    monkeypatch.setattr(SK, "write_dataset", write)
    merge([(1, 3, 30)], "next")
    rows = SK.read_dataset(spark, path, ["station_id", "day", "v"]).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 10), (1, 2, 20), (1, 3, 30), (2, 1, 10)]
