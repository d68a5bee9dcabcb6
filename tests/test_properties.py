"""Properties that hold on any input: results ignore row order and
partitioning, anomalies average zero within an event, the bearing difference
is symmetric and bounded, the interval join returns exactly the rows a
brute-force scan finds, and plans stay inside the JVM without nested-loop
joins except where Python is the point."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.operators import clean as CLN
from squall.operators import climatology as CLIM
from squall.operators import events as EV
from squall.operators import extremes as EX
from squall.operators import peaks as PK
from squall.sources.tables import Tables
from tests.compare import values_close
from tests.conftest import data_dir


def _odd(spark):
    t = Tables(spark, data_dir("odd"))
    return t, CLN.clean_observations(t.minute_obs, t.stations)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_order_and_partitioning(spark):
    t, clean = _odd(spark)
    shuffled_obs = t.minute_obs.repartition(7).orderBy(F.rand(5))
    clean2 = CLN.clean_observations(shuffled_obs, t.stations.repartition(3))
    p1, p2 = PK.daily_peaks(clean), PK.daily_peaks(clean2)
    assert _rows(p1) == _rows(p2)
    # means may differ in the last bits with the summation order
    r1, r2 = _rows(PK.gust_ratio_classes(clean, p1)), _rows(PK.gust_ratio_classes(clean2, p2))
    assert len(r1) == len(r2) and all(values_close(a, b) for a, b in zip(r1, r2))
    s1 = EV.event_series(clean, p1)
    s2 = EV.event_series(clean2.repartition(5), p2)
    assert s1.count() == s2.count()
    assert _rows(s1.select("station_id", "date", "tdiff")) == _rows(s2.select("station_id", "date", "tdiff"))


def test_anomalies_average_zero_within_each_event(spark):
    _, clean = _odd(spark)
    s = EV.event_series(clean, PK.daily_peaks(clean))
    worst = s.groupBy("station_id", "date").agg(
        *[F.abs(F.avg(c)).alias(c) for c in ("tempanom", "stnpanom", "dpanom", "uanom", "vanom")]
    ).select(F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in
                          ("tempanom", "stnpanom", "dpanom", "uanom", "vanom")]).alias("m")).agg(
        F.max("m")).first()[0]
    assert worst is None or worst < 1e-9


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-720, 720), st.floats(-720, 720)), min_size=1, max_size=50))
def test_direction_change_symmetric_and_bounded(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    out = df.select(C.direction_change("a", "b").alias("ab"), C.direction_change("b", "a").alias("ba")).collect()
    for r in out:
        assert abs(r["ab"] - r["ba"]) < 1e-9 and 0.0 <= r["ab"] <= 180.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(60, 160), min_size=3, max_size=40), st.sampled_from([-0.1, 0.1]))
def test_return_levels_rise_with_period(spark, gusts, shape):
    cp = spark.createDataFrame([(1, "convective", float(g)) for g in gusts],
                               "station_id int, storm_group string, windgust double")
    fit = EX.fit_gpd(cp, shape=shape).withColumn("years", F.lit(10))
    levels = [r["level"] for r in EX.return_levels(fit).orderBy("period").collect()]
    assert levels == sorted(levels)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark):
    t, clean = _odd(spark)
    peaks = PK.daily_peaks(clean)
    series = EV.event_series(clean, peaks)
    cp = spark.createDataFrame([(1, dt.date(2020, 1, 1), "Thunderstorm", 80.0, "convective")],
                               "station_id int, date date, storm_type string, windgust double, storm_group string")
    frames = {
        "clean": clean, "peaks": peaks, "descriptions": PK.peak_descriptions(clean, peaks),
        "series": series, "complete": EV.complete_events(series),
        "tensors": EV.event_tensors(EV.complete_events(series)),
        "statistics": PK.daily_statistics(clean), "fits": EX.fit_gpd(cp),
        "density": EX.gust_density(cp), "histogram": CLIM.gust_histogram(cp),
    }
    for name, df in frames.items():
        plan = _plan(df)
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                     "NestedLoopJoin", "CartesianProduct"):
            assert node not in plan, f"{name}: {node}"


def test_daily_peaks_limit_each_group_before_the_shuffle(spark):
    _, clean = _odd(spark)
    assert "WindowGroupLimit" in _plan(PK.daily_peaks(clean))


_minutes = st.integers(min_value=0, max_value=3 * 1440 - 1)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), _minutes, st.one_of(st.none(), st.integers(0, 120))),
                min_size=1, max_size=300, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 150))
def test_peak_windows_match_brute_force(spark, rows, radius):
    # made-up observations: three stations over three days, gusts or nulls
    t0 = dt.datetime(2020, 3, 1)
    clean = spark.createDataFrame(
        [(s, t0 + dt.timedelta(minutes=m), (t0 + dt.timedelta(minutes=m)).date(),
          None if g is None else float(g)) for s, m, g in rows],
        "station_id int, ts timestamp_ntz, date date, windgust double")
    peaks = PK.daily_peaks(clean.withColumns({c: F.lit(None).cast("double") for c in
                                              ("windspd", "winddir", "temp", "dewpoint", "rh",
                                               "mslp", "stnp", "rainfall")})
                           .withColumn("ts_lst", F.col("ts")))
    got = sorted((r["station_id"], r["peak_date"], r["tdiff"])
                 for r in PK.peak_windows(clean, peaks, radius, radius, ["windgust"]).collect())
    best = {}
    for s, m, g in rows:
        if g is None:
            continue
        day = m // 1440
        if (s, day) not in best or (g, -m) > (best[(s, day)][0], -best[(s, day)][1]):
            best[(s, day)] = (g, m)
    want = sorted((s, (t0 + dt.timedelta(days=day)).date(), m - pm)
                  for (s, day), (_, pm) in best.items()
                  for s2, m, _ in rows if s2 == s and abs(m - pm) <= radius)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-50, 50)), min_size=2, max_size=40).filter(
    lambda v: any(x is not None for x in v)))
def test_gap_fill_matches_linear_interpolation(spark, values):
    # made-up channel values of one event, with gaps
    series = spark.createDataFrame([(1, dt.date(2020, 1, 1), i - 20, v) for i, v in enumerate(values)],
                                   "station_id int, date date, tdiff int, windgust double")
    got = [r["windgust"] for r in EV.fill_within_events(series, ["windgust"]).orderBy("tdiff").collect()]
    known = [(i - 20, v) for i, v in enumerate(values) if v is not None]
    want = np.interp([i - 20 for i in range(len(values))], [k for k, _ in known], [v for _, v in known])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
