"""Which delivered files stand behind a result, so that the effects of a faulty file
can be found and undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions import constants as K

KEY = ["station_id", "date"]


def peak_files(record: DataFrame, peaks: DataFrame, minutes: int = K.RATIO_HALF_WIDTH) -> DataFrame:
    """(station_id, date, source_file, n_rows, first_ts, last_ts, has_peak): for every
    daily peak, the files that supplied a minute it rests on.

    Those are the minutes of its date, among which it was found, and the ones within
    ``minutes`` of it, from which its features, category and series are cut. Both are
    found by one join on station and date, and each file's rows are counted before
    they are shuffled."""
    first, last = (F.to_date(F.timestamp_add("MINUTE", F.lit(m), "ts")) for m in (-minutes, minutes))
    spans = peaks.select("station_id", "date", F.col("ts").alias("peak_ts"), F.explode(F.sequence(first, last)).alias("day"))
    rows = record.select("station_id", F.col("date").alias("day"), "ts", "source_file")
    near = F.abs(F.timestamp_diff("SECOND", F.col("peak_ts"), F.col("ts"))) <= 60 * minutes
    return rows.join(spans, ["station_id", "day"]).where((F.col("day") == F.col("date")) | near).groupBy(
        *KEY, "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.col("ts") == F.col("peak_ts")).alias("has_peak"))
