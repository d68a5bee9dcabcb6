"""Network-wide summaries: the daily network's station lists and approximate
distributions over the whole minute record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions import columns as C


def daily_network_station_list(daily: DataFrame, stations: DataFrame, listed_days: int = 1825,
                               long_days: int = 3650) -> DataFrame:
    """Days with a daily gust per station of the daily network, and whether
    it qualifies for the station list and the long-record list. Repeated
    reports of a day are collapsed by a first aggregate on (station, day)."""
    days = daily.filter(F.col("windgust").isNotNull()).groupBy("stnNum", "YYYY", "MM", "DD").agg(
        F.lit(1).alias("_one"))
    counts = days.groupBy("stnNum").agg(F.count(F.lit(1)).alias("gust_days"))
    every = daily.select("stnNum").distinct()
    st = stations.select(F.col("stnNum").cast("int").alias("stnNum"), F.trim("stnName").alias("name"),
                         F.col("stnLat").alias("lat"), F.col("stnLon").alias("lon"),
                         F.col("stnElev").alias("elevation"))
    out = every.join(counts, "stnNum", "left").fillna(0, ["gust_days"]).join(st, "stnNum", "left")
    return out.select(
        F.col("stnNum").cast("int").alias("station_id"),
        F.col("gust_days").cast("bigint").alias("gust_days"),
        (F.col("gust_days") >= listed_days).alias("listed"),
        (F.col("gust_days") >= long_days).alias("long_record"),
        "name", "lat", "lon", "elevation")


def approx_gust_quantiles(clean: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10_000) -> DataFrame:
    """Per station, the exact count of good gusts and approximate quantiles
    (rank error at most n / accuracy) from mergeable sketches, so a station
    holding a third of the record costs no more memory than any other."""
    q = F.percentile_approx("windgust", list(probs), accuracy)
    g = clean.filter(F.col("windgust").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["p50", "p90", "p99", "p999"]
    return g.select("station_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_event_day_counts(peaks_with_state: DataFrame, threshold: float = 60.0,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct windy station-days and stations per state and
    year, from HyperLogLog++ sketches merged across tasks."""
    p = peaks_with_state.filter(F.col("windgust") > threshold)
    return p.groupBy("state", F.year("date").alias("year")).agg(
        F.approx_count_distinct(F.xxhash64("station_id", "date"), rsd).cast("bigint").alias("station_days"),
        F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations"))


def with_state(df: DataFrame, stations: DataFrame) -> DataFrame:
    st = stations.select(F.col("stnNum").cast("int").alias("station_id"),
                         C.clean_state("stnState").alias("state"))
    return df.join(st, "station_id", "left")
