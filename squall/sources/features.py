"""Reading GeoJSON feature collections of any size in parallel.

A collection is one JSON document, so a reader that starts in its middle can't tell
whether it stands inside a text or how deep. A first pass over byte ranges finds how
each range changes that, for both cases; summed up in order, this gives the state at
every border. The second pass lets each range parse the features that begin in it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.sources.storage import open_file

RANGE_BYTES = 32 << 20
# a text, closed or cut off by the end of the data, or a bracket outside of texts
TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*+(?:(")|\\?\Z)|[{}\[\]]', re.S)
REST_OF_TEXT = re.compile(rb'(?:[^"\\]|\\.)*+"', re.S)
ESCAPED = re.compile(rb"\\.", re.S)


def border(stream, at: int, size: int) -> int:
    """The first place from ``at`` on that no backslash precedes."""
    while 0 < at < size:
        stream.seek(at - 1)
        if stream.read(1) != b"\\":
            break
        at += 1
    return min(at, size)


def depth_change(parts: list[bytes]) -> int:
    return sum(p.count(b"{") + p.count(b"[") - p.count(b"}") - p.count(b"]") for p in parts)


def objects(stream, start: int, stop: int, quoted: bool, depth: int) -> Iterator[bytes]:
    """The objects that open two levels deep between ``start`` and ``stop``, whole."""
    stream.seek(start)
    data, at, opened = stream.read(stop - start), 0, None
    if quoted:
        rest = REST_OF_TEXT.match(data)
        if rest is None:  # one text fills the range
            return
        at = rest.end()
    while True:
        for token in TOKEN.finditer(data, at):
            mark = token.group()[:1]
            if mark == b'"':
                if token.group(1) is None:
                    break
            elif mark in b"{[":
                if depth == 2 and mark == b"{":
                    if start + token.start() >= stop:
                        return
                    opened = token.start()
                depth += 1
            else:
                depth -= 1
                if depth == 2 and opened is not None:
                    yield data[opened:token.end()]
                    opened = None
                    if start + token.end() >= stop:
                        return
        if opened is None:
            return
        # the last feature goes on beyond the range
        more = stream.read(max(1 << 20, len(data) - opened))
        if not more:
            raise ValueError("the collection ends inside a feature")
        start, data, at, depth, opened = start + opened, data[opened:] + more, 0, 2, None


def read_features(spark: SparkSession, path: str, properties: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The features of the GeoJSON files at ``path`` as (lon, lat, properties...), typed by
    the schema ``properties``. Missing properties are null and others are left out.
    Texts and numbers come back exactly, however the document is laid out. The driver
    holds one short row for each ``range_bytes`` of the files."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    cuts = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("at"))
    spread = 4 * spark.sparkContext.defaultParallelism

    def measure(batches):
        for batch in batches:
            for path, size, at in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as stream:
                    start, stop = border(stream, at, size), border(stream, min(at + range_bytes, size), size)
                    stream.seek(start)
                    parts = ESCAPED.sub(b"", stream.read(stop - start)).split(b'"')
                yield pa.RecordBatch.from_pylist([{
                    "path": path, "start": start, "stop": stop, "turns": len(parts) % 2 == 0,
                    "outside": depth_change(parts[::2]), "inside": depth_change(parts[1::2])}])

    measured = cuts.repartition(spread, "path", "at").mapInArrow(
        measure, "path string, start long, stop long, turns boolean, outside long, inside long").collect()
    states, last = [], None
    for r in sorted(measured):
        if r["path"] != last:
            last, quoted, depth = r["path"], False, 0
        states.append((r["path"], r["start"], r["stop"], quoted, depth))
        depth += r["inside"] if quoted else r["outside"]
        quoted ^= r["turns"]

    def parse(batches):
        for batch in batches:
            for path, start, stop, quoted, depth in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as stream:
                    found = []
                    for feature in objects(stream, start, stop, quoted, depth):
                        found.append(feature.decode())
                        if len(found) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(found)], ["feature"])
                            found = []
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["feature"])

    ranges = spark.createDataFrame(states, "path string, start long, stop long, quoted boolean, depth long")
    shape = f"type string, geometry struct<coordinates: array<double>>, properties struct<{properties}>"
    parsed = ranges.repartition(spread, "path", "start").mapInArrow(parse, "feature string").select(
        F.from_json("feature", shape).alias("f")).where("f.type = 'Feature'")
    return parsed.select(F.get("f.geometry.coordinates", F.lit(0)).alias("lon"),
                         F.get("f.geometry.coordinates", F.lit(1)).alias("lat"), "f.properties.*")


STATION_PROPERTIES = ("stnNum long, stnName string, stnLoc string, stnState string, stnElev double, stnWMOIndex int, "
                      "stnDataStartYear int, stnDataEndYear int, pctComplete double")


def read_station_points(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Station points under the register's property names as the typed station table."""
    return read_features(spark, path, STATION_PROPERTIES, range_bytes).selectExpr(
        "stnNum AS station_id", "stnName AS name", "stnLoc AS location", "stnState AS state", "lat", "lon",
        "stnElev AS elevation", "stnWMOIndex AS wmo_index", "stnDataStartYear AS start_year", "stnDataEndYear AS end_year",
        "pctComplete AS pct_complete")
