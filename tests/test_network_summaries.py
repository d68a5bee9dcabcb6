"""Approximate network summaries stay within their stated error of the
exact answers, and the channel scaler equals a direct calculation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.operators import classify as CL
from squall.operators import clean as CLN
from squall.operators import network as NET
from squall.operators import peaks as PK
from squall.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    t = Tables(spark, data_dir("sf0.1"))
    return t, CLN.clean_observations(t.minute_obs, t.stations).cache()


def test_approximate_quantiles_rank_error(clean):
    _, c = clean
    approx = {r["station_id"]: r for r in NET.approx_gust_quantiles(c).collect()}
    exact = c.filter(F.col("windgust").isNotNull()).select("station_id", "windgust").toPandas()
    for sid, g in exact.groupby("station_id"):
        x = np.sort(g.windgust.to_numpy())
        n = len(x)
        r = approx[sid]
        assert r["n"] == n
        prev = -math.inf
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            v = r[name]
            target = math.ceil(q * n)
            lo = np.searchsorted(x, v, side="left") + 1
            hi = np.searchsorted(x, v, side="right")
            # some rank of the value lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
            assert v >= prev
            prev = v


def test_approximate_distinct_counts_within_five_percent(clean):
    t, c = clean
    peaks = NET.with_state(PK.daily_peaks(c), t.stations)
    approx = {(r["state"], r["year"]): r for r in NET.approx_event_day_counts(peaks).collect()}
    exact = peaks.filter(F.col("windgust") > 60).groupBy("state", F.year("date").alias("year")).agg(
        F.count_distinct("station_id", "date").alias("days"),
        F.count_distinct("station_id").alias("stations")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r["state"], r["year"])]
        assert abs(a["station_days"] - r["days"]) <= 0.05 * r["days"]
        assert abs(a["stations"] - r["stations"]) <= 0.05 * r["stations"]


def test_channel_scaler_matches_numpy(spark):
    # made-up filled event rows; two events are training events
    rows = [(1, i % 3, float(i), float(i * i % 7), 1.0, float(-i)) for i in range(30)]
    complete = spark.createDataFrame(rows, "station_id int, day int, windgust double, tempanom double, "
                                           "stnpanom double, dpanom double").withColumn(
        "date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    train = spark.createDataFrame([(1, "2020-01-01"), (1, "2020-01-02")], "station_id int, d string").select(
        "station_id", F.col("d").cast("date").alias("date"))
    sc = {r["channel"]: r for r in CL.channel_scaler(complete, train).collect()}
    pdf = complete.toPandas()
    pdf = pdf[pdf.day < 2]
    for c in ("windgust", "tempanom", "stnpanom", "dpanom"):
        assert sc[c]["mean"] == pytest.approx(pdf[c].mean())
        assert sc[c]["std"] == pytest.approx(pdf[c].std(ddof=0))
        assert sc[c]["scale"] == (1.0 if pdf[c].std(ddof=0) == 0 else pytest.approx(pdf[c].std(ddof=0)))
