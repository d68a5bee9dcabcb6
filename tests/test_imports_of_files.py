"""Reading files back: feature collections in byte ranges, CSV files by their own
headers, and the manifest of a landing folder. All file contents are made up."""

from __future__ import annotations

import hashlib
import json
import os
import random
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from squall.sources import raw
from squall.sources.features import read_features, read_station_points

NAMES = ['plain', ' padded ', 'a "quoted" one', 'back\\slash\\', '},{"type":"Feature"', '[[{{', ']}', 'line\nbreak', '', 'NA', None,
         'Ünïcode 😀', '\\', '\\"', '"', 'x' * 300]


def collection(draw: random.Random, names: list) -> tuple[str, list]:
    """A feature collection in a random layout, and its rows."""
    features, rows = [], []
    for i, name in enumerate(names):
        point = [round(draw.uniform(-180, 180), 6), round(draw.uniform(-90, 90), 6)]
        members = [("type", "Feature"), ("geometry", {"type": "Point", "coordinates": point}),
                   ("properties", {"station_id": i, "name": name, "extra": {"deep": [1, {"a": "}"}]}})]
        draw.shuffle(members)
        features.append(dict(members))
        rows.append((i, name, *point))
    whole = [("type", "FeatureCollection"), ("crs", {"type": "name", "properties": {"name": "EPSG:7844"}}), ("features", features)]
    draw.shuffle(whole)
    return json.dumps(dict(whole), indent=draw.choice([None, 1, 3]), ensure_ascii=draw.random() < 0.5), rows


@pytest.mark.parametrize("range_bytes", [7, 64, 1000, 1 << 20])
def test_feature_ranges_lose_nothing(spark, range_bytes):
    folder, want = tempfile.mkdtemp(prefix="squall-geo-"), []
    draw = random.Random(range_bytes)
    for k in range(2 if range_bytes == 7 else 6):
        text, rows = collection(draw, draw.sample(NAMES, 4 if range_bytes == 7 else len(NAMES)))
        with open(os.path.join(folder, f"{k}.geojson"), "w", encoding="utf-8") as out:
            out.write(text)
        want += rows
    got = read_features(spark, folder, "station_id int, name string, missing double", range_bytes)
    key = lambda r: (r[0], str(r[1]), r[2])
    assert sorted(map(tuple, got.select("station_id", "name", "lon", "lat").collect()), key=key) == sorted(want, key=key)
    assert got.where("missing is not null").count() == 0


def test_station_points_are_typed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="squall-geo-"), "stations.geojson")
    feature = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [151.1, -33.9]},
               "properties": {"stnNum": 66037, "stnName": "A ", "stnElev": 6.0, "stnWMOIndex": None, "stnDataStartYear": 1990}}
    with open(path, "w") as out:
        json.dump({"type": "FeatureCollection", "features": [feature]}, out)
    assert read_station_points(spark, path).first().asDict() == {
        "station_id": 66037, "name": "A ", "location": None, "state": None, "lat": -33.9, "lon": 151.1, "elevation": 6.0,
        "wmo_index": None, "start_year": 1990, "end_year": None, "pct_complete": None}
    with open(path, "w") as out:
        out.write('{"type": "FeatureCollection", "features": []}')
    assert read_station_points(spark, path).count() == 0


LABELS = StructType([StructField("stnNum", LongType()), StructField("date", DateType()), StructField("stormType", StringType())])


def test_columns_are_found_by_each_files_own_header(spark):
    folder = tempfile.mkdtemp(prefix="squall-csv-")
    texts = {
        "a.csv": ',stnNum,date,stormType\n0,1,2020-01-01,Spike\n0,1,2020-01-01,Spike\n1,2,2020-01-02," Front, ""up""\nhigh "\n',
        "b.csv": 'idx,stormType,stnNum,date\n5,stnNum,3,2020-01-03\n6,"",4,bad\n',
        "c.csv": ',date,stnNum\n0,2020-01-05,5\n', "d.csv": 'stnNum,date,stormType\n', "e.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    got = raw.read_keyed_csv(spark, folder, LABELS)
    assert sorted((r[3][-5:], r[0], str(r[1]), r[2]) for r in got.collect()) == [
        ("a.csv", 1, "2020-01-01", "Spike"), ("a.csv", 1, "2020-01-01", "Spike"), ("a.csv", 2, "2020-01-02", ' Front, "up"\nhigh '),
        ("b.csv", 3, "2020-01-03", "stnNum"), ("b.csv", 4, "None", None), ("c.csv", 5, "2020-01-05", None)]
    with pytest.raises(PySparkException, match="more than 2 columns"):
        raw.read_keyed_csv(spark, folder, LABELS, most_columns=2).collect()
