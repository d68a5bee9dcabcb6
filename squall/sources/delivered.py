"""Delivered text files as tables of lines (``source_file``, ``line_no``,
``line``, ``received_at``): what each file is, which lines are well formed, and
their typed rows.

Three kinds of file carry data, told apart by name: minute files and daily
files, each of one station, with a header line, and station lists without one.
:func:`checked_lines` is the one place that decides whether a line is malformed,
so ingest, quarantine and reports always agree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.functions import constants as K
from squall.sources.files import base_name
from squall.sources.raw import MISSING

MINUTE, DAILY, STATIONS, OTHER = "minute", "daily", "stations", "other"
STATION_FILE = r"^(HD01D|DC02D)_Data_([0-9]{6})"

# Measures of a minute line in delivered order; each is followed by its flag.
MINUTE_MEASURES = ["rainfall", "temp", "dewpoint", "windspd", "winddir", "windgust", "windmin", "temp1max",
                   "temp1min", "mslp", "stnp", "wetbulb", "relhum", "windspdsd", "winddirsd", "visibility", "qnh"]
TIME_PARTS = ["year", "month", "day", "hour", "minute"]
LST = [f"{p}_lst" for p in TIME_PARTS]
SLOTS = ["00", "03", "06", "09", "12", "15", "18", "21"]

# Fields of a line by kind; every line ends with the field "#".
FIELDS = {
    MINUTE: ["rectype", "stnNum", *[f"{p}_local" for p in TIME_PARTS], *LST,
             *[c for m in MINUTE_MEASURES for c in (m, K.MEASURE_FLAGS[m])], "aws_flag", "end"],
    DAILY: ["id", "stnNum", "YYYY", "MM", "DD", "rain", "rainq", "maxtemp", "maxtempq", "mintemp", "mintempq",
            "windgust", "windgustq", "gustdir", "gustdirq", "gusttime", "gusttimeq",
            *[f"PresentWx{s}" for s in SLOTS], *[f"PastWx{s}" for s in SLOTS],
            "thunder", "hail", "duststorm", "end"],
    STATIONS: ["id", "stnNum", "rainfalldist", "stnName", "stnOpen", "stnClose", "stnLat", "stnLon", "stnLoc",
               "stnState", "stnElev", "stnBarometerElev", "stnWMOIndex", "stnDataStartYear", "stnDataEndYear",
               "pctComplete", "pctY", "pctN", "pctW", "pctS", "pctI", "end"],
}

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]$"
# A comma and the field after it; a field in double quotes may hold commas.
QUOTED_FIELD = r'(, *"(?:[^"]++|"")*+" *(?=,|$)|,[^,]*)'


def file_kind(path: str | Column) -> Column:
    name = base_name(path)
    return (F.when(name.rlike(r"^HD01D_Data_[0-9]{6}"), F.lit(MINUTE))
            .when(name.rlike(r"^DC02D_Data_[0-9]{6}"), F.lit(DAILY))
            .when(name.startswith("HD01D_StnDet"), F.lit(STATIONS)).otherwise(F.lit(OTHER)))


def _unquoted(field: Column) -> Column:
    """The text of a field that still has its leading comma."""
    text = F.trim(F.substr(field, F.lit(2)))
    inner = F.regexp_replace(F.regexp_extract(text, r'^"([\s\S]*)"$', 1), '""', '"')
    return F.trim(F.when(text.rlike(r'^"[\s\S]*"$'), inner).otherwise(text))


def _fields(kind: str) -> Column:
    """The fields of a line without the blanks around them; missing ones are NULL."""
    line = F.coalesce("line", F.lit(""))
    if kind == STATIONS:
        found = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD), F.lit(1)), _unquoted)
        return F.transform(found, lambda x: F.when(x != "", x))
    return F.transform(F.split(line, ",", -1), lambda x: F.when(~F.trim(x).isin("", MISSING), F.trim(x)))


def _field(kind: str, name: str) -> Column:
    return F.get("fields", F.lit(FIELDS[kind].index(name)))


def _whole(kind: str, name: str) -> Column:
    v = _field(kind, name)
    return F.when(v.rlike(WHOLE), v.try_cast("int"))


def _not_decimal(kind: str, names: list[str]) -> Column:
    return F.exists(F.array(*[_field(kind, n) for n in names]), lambda v: F.coalesce(~v.rlike(DECIMAL), F.lit(False)))


def _minute_of(kind: str) -> Column:
    return C.timestamp_ntz(*[_whole(kind, c) for c in LST])


def _date_of(kind: str) -> Column:
    at = C.timestamp_ntz(*[_whole(kind, c) for c in ("YYYY", "MM", "DD")], F.lit(0), F.lit(0))
    return F.to_date(at)


def _problem(kind: str) -> Column:
    """Why a line is malformed, NULL for a good one."""
    station = _whole(kind, "stnNum")
    other_station = F.coalesce(station != F.col("file_station"), F.lit(True))
    found = F.when(F.size("fields") != len(FIELDS[kind]), F.lit("field_count"))
    if kind == MINUTE:
        return (found.when(other_station, F.lit("station")).when(_minute_of(kind).isNull(), F.lit("time"))
                .when(_not_decimal(kind, MINUTE_MEASURES), F.lit("number")))
    if kind == DAILY:
        bad_time = F.coalesce(~_field(kind, "gusttime").rlike(HHMM), F.lit(False))
        return (found.when(other_station, F.lit("station")).when(_date_of(kind).isNull(), F.lit("time"))
                .when(_not_decimal(kind, ["windgust"]), F.lit("number")).when(bad_time, F.lit("gust_time")))
    bad_whole = [_field(kind, c).isNotNull() & _whole(kind, c).isNull()
                 for c in ("stnWMOIndex", "stnDataStartYear", "stnDataEndYear")]
    return (found.when(station.isNull(), F.lit("station"))
            .when(_not_decimal(kind, ["stnLat", "stnLon", "stnElev", "pctComplete"]), F.lit("number"))
            .when(bad_whole[0] | bad_whole[1] | bad_whole[2], F.lit("number")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers with its file's ``kind`` and ``file_station``, its
    ``fields``, and the ``problem`` that makes it malformed (NULL for good lines,
    and for files of another kind, which are not read)."""
    kind = F.col("kind")
    station = F.regexp_extract(base_name("source_file"), STATION_FILE, 2).try_cast("int")
    named = lines.select("source_file", "line_no", "line", "received_at", file_kind("source_file").alias("kind"),
                         station.alias("file_station"))
    fields = F.when(kind == STATIONS, _fields(STATIONS)).when(kind != OTHER, _fields(MINUTE))
    # exploded, so that a later filter on the fields doesn't split the line again for each field it reads
    split = named.where((F.col("line_no") != 1) | ~kind.isin(MINUTE, DAILY)).select("*", F.explode(F.array(fields)).alias("fields"))
    return split.withColumn("problem", F.when(kind == MINUTE, _problem(MINUTE)).when(
        kind == DAILY, _problem(DAILY)).when(kind == STATIONS, _problem(STATIONS)))


def malformed(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("problem").isNotNull()).select(
        "source_file", "line_no", "line", F.col("problem").alias("reason"))


def _good(checked: DataFrame, columns: list[Column]) -> DataFrame:
    return checked.where(F.col("problem").isNull()).select(*columns, "source_file", "line_no", "received_at")


def minute_rows(checked: DataFrame, *keep: str) -> DataFrame:
    """Good minute lines in the columns that the clean table is made from, and those to ``keep``."""
    return _good(checked, [
        *[F.col(c) for c in keep],
        *[_whole(MINUTE, c).alias(c) for c in ["stnNum", *LST]],
        *[_field(MINUTE, m).cast("double").alias(m) for m in MINUTE_MEASURES],
        *[_field(MINUTE, q).alias(q) for q in K.MEASURE_FLAGS.values()]])


def daily_rows(checked: DataFrame) -> DataFrame:
    """Good daily lines in the columns of daily reports, with their local ``date``."""
    text = FIELDS[DAILY][FIELDS[DAILY].index("gusttime"):-1]
    return _good(checked, [
        *[_whole(DAILY, c).alias(c) for c in ("stnNum", "YYYY", "MM", "DD")], _date_of(DAILY).alias("date"),
        _field(DAILY, "windgust").cast("double").alias("windgust"), *[_field(DAILY, c).alias(c) for c in text]])


def station_rows(checked: DataFrame) -> DataFrame:
    """Good lines of station lists as typed stations, one row per line."""
    names = {"name": "stnName", "location": "stnLoc", "state": "stnState"}
    numbers = {"lat": "stnLat", "lon": "stnLon", "elevation": "stnElev"}
    whole = {"wmo_index": "stnWMOIndex", "start_year": "stnDataStartYear", "end_year": "stnDataEndYear"}
    return _good(checked, [
        _whole(STATIONS, "stnNum").alias("station_id"), *[_field(STATIONS, c).alias(n) for n, c in names.items()],
        *[_field(STATIONS, c).cast("double").alias(n) for n, c in numbers.items()],
        *[_whole(STATIONS, c).alias(n) for n, c in whole.items()],
        _field(STATIONS, "pctComplete").cast("double").alias("pct_complete")])


def line_checksums(lines: DataFrame) -> DataFrame:
    """(source_file, received_at, md5, n_lines) of each file for the ledger. ``md5``
    is a checksum of the file's numbered lines: sums of hashes, which every task
    adds up for its own part of a file, so no text is shuffled."""
    part = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    return lines.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines"),
        F.md5(F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(part).cast("string")).cast("binary")).alias("md5"))


def _text_md5(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MD5 of each file from lines sorted by file and number, a batch at a time."""
    def row(path, digest):
        return pa.RecordBatch.from_pydict({"source_file": [path], "md5": [digest.hexdigest()]})
    current, digest = None, None
    for batch in batches:
        for path, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if path != current:
                if digest is not None:
                    yield row(current, digest)
                current, digest = path, hashlib.md5()
            digest.update((line or "").encode() + b"\n")
    if digest is not None:
        yield row(current, digest)


def text_md5(lines: DataFrame) -> DataFrame:
    """(source_file, md5): the MD5 of each file's text, every line ended by a line
    feed. A digest takes its text in order, so one task reads a file's sorted
    lines as a stream and holds one batch of them."""
    ordered = lines.select("source_file", "line", "line_no").repartition("source_file").sortWithinPartitions(
        "source_file", "line_no").select("source_file", "line")
    return ordered.mapInArrow(_text_md5, "source_file string, md5 string")


def delivery_report(lines: DataFrame) -> DataFrame:
    """One row per file: what it is, its checksum, and its good and malformed
    lines. A file with only a header has no lines but keeps its row."""
    read = F.col("kind") != OTHER
    counts = checked_lines(lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(read & F.col("problem").isNull()).alias("accepted"),
        F.count("problem").alias("quarantined"))
    files = lines.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    number = F.regexp_extract(base_name("source_file"), STATION_FILE, 2).try_cast("int")
    return files.join(text_md5(lines), "source_file").join(counts, "source_file", "left").select(
        "source_file", file_kind("source_file").alias("kind"), number.alias("station_id"), "received_at", "md5",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "accepted", "quarantined")])
