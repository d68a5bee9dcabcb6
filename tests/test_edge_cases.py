"""Hand-computed edge cases of the operators, on small made-up tables.

Every input here is invented for the test; expected values follow from the
definitions of the operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.operators import climatology as CLIM
from squall.operators import events as EV
from squall.operators import extremes as EX
from squall.operators import peaks as PK
from squall.operators import scores as SC
from squall.operators.clean import clean_observations
from squall.operators.catalogue import decoded_daily_weather
from squall.sources.tables import read_table
from tests.conftest import data_dir

T0 = dt.datetime(2020, 1, 2, 0, 10)

CLEAN_SCHEMA = ("station_id int, ts timestamp_ntz, date date, windgust double, temp double, "
                "stnp double, winddir double, rainfall double, windspd double, dewpoint double, "
                "rh double, ts_lst timestamp_ntz, mslp double")


def clean_rows(spark, rows):
    """A clean-observation table from (station, ts, {column: value}) rows."""
    cols = [c.split()[0] for c in CLEAN_SCHEMA.split(", ")]
    out = []
    for sid, ts, vals in rows:
        r = {c: None for c in cols}
        r.update(station_id=sid, ts=ts, date=ts.date(), ts_lst=ts, **vals)
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def frame_like(spark, table, rows):
    """Rows in the schema of a real input table, unset columns NULL."""
    schema = read_table(spark, data_dir("sf0.001"), table).schema
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


# ---------------------------------------------------------------- scalar functions

def test_relative_humidity(spark):
    assert one(spark, C.relative_humidity(F.lit(20.0), F.lit(10.0))) == pytest.approx(52.511655, abs=1e-6)


def test_wind_components(spark):
    assert one(spark, C.wind_u(F.lit(10.0), F.lit(270.0))) == pytest.approx(10.0)
    assert one(spark, C.wind_v(F.lit(10.0), F.lit(270.0))) == pytest.approx(0.0, abs=1e-9)


@pytest.mark.parametrize("a,b,want", [(350, 10, 20), (0, 180, 180), (0, 360, 0), (10, 350, 20)])
def test_direction_change(spark, a, b, want):
    v = one(spark, C.direction_change(F.lit(float(a)), F.lit(float(b))))
    assert v == want and math.copysign(1, v) == 1


def test_ratio_rule_boundaries(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.9, 1.9), (None, 1.0)], "r1 double, r2 double")
    got = [r["category"] for r in PK.classify_by_ratio(df).collect()]
    assert got == ["convective", "synoptic", "convective"]


def test_reclassify_spurious(spark):
    df = spark.createDataFrame([(151.0, 9.1, "Thunderstorm"), (150.0, 9.1, "Thunderstorm"),
                                (151.0, 9.1, "Spike")], "windgust double, gustratio double, storm_type string")
    got = [r["storm_type"] for r in CLIM.reclassify_spurious(df).collect()]
    assert got == ["Unclassified", "Thunderstorm", "Spike"]


# ---------------------------------------------------------------- placing in UTC

def test_sa_local_standard_time_to_utc(spark):
    obs = frame_like(spark, "minute_obs", [dict(
        rectype="hm", stnNum=900001, year_lst=2020, month_lst=1, day_lst=1, hour_lst=9, minute_lst=0,
        year_local=2020, month_local=1, day_local=1, hour_local=10, minute_local=0,
        windgust=50.0, windgustq="Y", temp=20.0, tempq="N", dewpoint=10.0, dewpointq="Y",
        aws_flag="1", source_file="HD01D_Data_900001_1.txt",
        received_at=dt.datetime(2020, 2, 1))])
    st = frame_like(spark, "stations", [dict(stnNum=900001, stnState=" sa ")])
    r = clean_observations(obs, st).first()
    assert r["ts"] == dt.datetime(2019, 12, 31, 23, 30) and r["date"] == dt.date(2019, 12, 31)
    assert r["state"] == "SA" and r["windgust"] == 50.0 and r["temp"] is None
    assert r["rh"] == pytest.approx(52.511655, abs=1e-6)  # humidity uses the unmasked temperature
    assert clean_observations(obs, st, humidity_from_masked=True).first()["rh"] is None


# ---------------------------------------------------------------- peaks and windows

def test_daily_peak_ties_and_empty_days(spark):
    rows = [(1, T0, {"windgust": 80.0}), (1, T0 + dt.timedelta(minutes=5), {"windgust": 80.0}),
            (1, T0 + dt.timedelta(days=1), {"windgust": None})]
    peaks = PK.daily_peaks(clean_rows(spark, rows)).collect()
    assert len(peaks) == 1 and peaks[0]["ts"] == T0


def test_interval_join_crosses_midnight(spark):
    grid = [(1, T0 + dt.timedelta(minutes=m), {"windgust": 100.0 if m == 0 else 40.0})
            for m in range(-200, 201)]
    clean = clean_rows(spark, grid)
    w = PK.peak_windows(clean, PK.daily_peaks(clean).filter(F.col("date") == T0.date()), 60, 60,
                        ["windgust"])
    assert w.count() == 121
    assert w.filter(F.to_date("ts") < T0.date()).count() == 50
    plan = w._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _single_peak(spark, n_side, other, extra=None):
    rows = []
    for m in range(-n_side, n_side + 1):
        vals = {"windgust": 100.0 if m == 0 else other, "temp": 20.0, "stnp": 1000.0,
                "winddir": 90.0, "dewpoint": 10.0, "windspd": 30.0, "rainfall": None}
        if extra:
            vals.update(extra(m))
        rows.append((1, T0 + dt.timedelta(minutes=m), vals))
    return clean_rows(spark, rows)


def test_gust_ratio_and_rain_sums(spark):
    clean = _single_peak(spark, 120, 40.0, lambda m: {"rainfall": 1.0 if m == 0 else None})
    peaks = PK.daily_peaks(clean)
    f = PK.daily_peak_features(clean, peaks).filter(F.col("date") == T0.date()).first()
    assert f["gustratio"] == pytest.approx(12100 / 4900)
    assert f["prerain"] == 1.0 and f["postrain"] == 1.0
    r = PK.gust_ratio_classes(clean, peaks).filter(F.col("date") == T0.date()).first()
    assert r["v1"] == pytest.approx(4900 / 121) and r["v2"] == pytest.approx(4900 / 121)
    assert r["category"] == "convective"


def test_rain_all_null_gives_zero(spark):
    clean = _single_peak(spark, 60, 40.0)
    f = PK.daily_peak_features(clean, PK.daily_peaks(clean)).first()
    assert f["prerain"] == 0.0 and f["postrain"] == 0.0


def test_emergence_counts_ties(spark):
    rows = [(1, T0, {"windgust": 100.0}), (1, T0 + dt.timedelta(minutes=1), {"windgust": 100.0}),
            (1, T0 + dt.timedelta(minutes=2), {"windgust": 50.0})]
    clean = clean_rows(spark, rows)
    f = PK.daily_peak_features(clean, PK.daily_peaks(clean)).first()
    assert f["emergence"] == pytest.approx(100 / 75)


def test_rolling_change_frame(spark):
    rows = [(1, T0 + dt.timedelta(minutes=i), {"temp": None if i == 3 else float(i)}) for i in range(40)]
    t0 = F.lit(T0.isoformat(sep=" ")).cast("timestamp_ntz")
    w = clean_rows(spark, rows).withColumn("tdiff", F.timestamp_diff("MINUTE", t0, "ts").cast("int"))
    w = PK._rolling_firsts(w, ["station_id"], 30, ["temp"])
    got = {r["tdiff"]: r["chg"] for r in w.select("tdiff", (F.col("temp") - F.col("temp_first")).alias("chg")).collect()}
    assert [got[i] for i in (0, 1, 3, 29, 30, 32, 33)] == [0, 1, None, 29, 29, None, 29]


@pytest.mark.parametrize("n_null,n_rows,accepted", [(24, 121, True), (25, 121, False), (20, 100, True)])
def test_missing_data_gate(spark, n_null, n_rows, accepted):
    half = (n_rows - 1) // 2
    rows = []
    for i, m in enumerate(range(-half, n_rows - half)):
        rows.append((1, T0 + dt.timedelta(minutes=m), {
            "windgust": 100.0 if m == 0 else 40.0, "temp": None if 0 < i <= n_null else 20.0,
            "stnp": 1000.0, "winddir": 90.0, "dewpoint": 10.0}))
    clean = clean_rows(spark, rows)
    g = EV.event_quality_gate(clean, PK.daily_peaks(clean)).first()
    assert g["n_rows"] == n_rows and g["accepted"] is accepted
    assert (EV.event_series(clean, PK.daily_peaks(clean)).count() > 0) is accepted


def test_peak_at_threshold_is_no_event(spark):
    clean = _single_peak(spark, 60, 40.0, lambda m: {"windgust": 60.0 if m == 0 else 40.0})
    assert EV.event_series(clean, PK.daily_peaks(clean)).count() == 0


def test_gap_fill_and_short_events(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    series = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), i, v) for i, v in enumerate(vals)],
        "station_id int, date date, tdiff int, windgust double")
    filled = EV.fill_within_events(series, ["windgust"])
    got = [r["windgust"] for r in filled.orderBy("tdiff").collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert EV.complete_events(series, channels=["windgust"]).count() == 0
    rej = EV.complete_event_rejects(series, channels=["windgust"]).first()
    assert rej["reason"] == "short" and rej["n_rows"] == 6


# ---------------------------------------------------------------- daily weather slots

@pytest.mark.parametrize("hour,present,past", [(1, "00", "03"), (2, "03", "03"), (22, "21", "00"),
                                               (23, "21", "00"), (0, "00", "03"), (3, "03", "06"),
                                               (20, "21", "21"), (21, "21", "00")])
def test_weather_slot_choice(spark, hour, present, past):
    slots = ["00", "03", "06", "09", "12", "15", "18", "21"]
    row = dict(stnNum=900001, id="dc", YYYY=2020, MM=1, DD=1, gusttime=f"{hour:02d}00",
               duststorm="N", gustdir=0.0, gustdirq="Y", gusttimeq="Y", windgustq="Y")
    row.update({f"PresentWx{s}": f"p{s}" for s in slots})
    row.update({f"PastWx{s}": f"q{s}" for s in slots})
    daily = frame_like(spark, "daily_reports", [row])
    st = frame_like(spark, "stations", [dict(stnNum=900001, stnState="QLD")])
    codes = spark.createDataFrame([(1, "made-up code")], "code int, description string")
    r = decoded_daily_weather(daily, st, codes).first()
    assert (r["present_weather"], r["past_weather"]) == (f"p{present}", f"q{past}")


def test_weather_codes_decode_or_pass_through(spark):
    slots = ["00", "03", "06", "09", "12", "15", "18", "21"]
    row = dict(stnNum=900001, id="dc", YYYY=2020, MM=1, DD=1, gusttime="0000", duststorm="N",
               gustdir=0.0, gustdirq="Y", gusttimeq="Y", windgustq="Y")
    row.update({f"PresentWx{s}": " 07" for s in slots})
    row.update({f"PastWx{s}": "//" for s in slots})
    daily = frame_like(spark, "daily_reports", [row, dict(row, DD=2, gusttime="2460")])
    st = frame_like(spark, "stations", [dict(stnNum=900001, stnState="QLD")])
    codes = spark.createDataFrame([(7, "made-up dust")], "code int, description string")
    rows = decoded_daily_weather(daily, st, codes).collect()
    assert len(rows) == 1
    assert rows[0]["present_weather"] == "made-up dust" and rows[0]["past_weather"] == "//"
    assert rows[0]["ts"] == dt.datetime(2019, 12, 31, 14, 0)


# ---------------------------------------------------------------- summaries and scores

def test_interpolated_quantiles(spark):
    cp = spark.createDataFrame([(v, "Thunderstorm", "convective") for v in (1.0, 2.0, 4.0, 10.0)],
                               "windgust double, storm_type string, storm_group string")
    r = CLIM.gust_quantiles(cp).filter(F.col("storm_type") == "All").first()
    assert r["p50"] == pytest.approx(3.0) and r["p99"] == pytest.approx(9.82)


def test_skill_scores_worked_example(spark):
    classes = ["a", "b", "c"]
    cells = [[3, 1, 0], [1, 2, 1], [0, 0, 2]]
    pairs = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), classes[i], classes[j]) for i in range(3) for j in range(3)
         for _ in range(cells[i][j])], "station_id int, date date, observed string, predicted string")
    r = SC.skill_scores(pairs, classes=classes, gerrity_classes=classes).first()
    assert r["n"] == 10 and r["accuracy"] == pytest.approx(0.7)
    assert r["heidke"] == pytest.approx(0.545455, abs=1e-6)
    assert r["gerrity"] == pytest.approx(0.729167, abs=1e-6)


def test_gerrity_perfect_forecast_is_one(spark):
    classes = ["a", "b", "c", "d"]
    pairs = spark.createDataFrame([(1, dt.date(2020, 1, 1), c, c) for c in classes for _ in range(3)],
                                  "station_id int, date date, observed string, predicted string")
    r = SC.skill_scores(pairs, classes=classes, gerrity_classes=classes).first()
    assert r["gerrity"] == pytest.approx(1.0) and r["accuracy"] == 1.0


def test_confusion_matrix_keeps_zero_cells(spark):
    pairs = spark.createDataFrame([(1, dt.date(2020, 1, 1), "Spike", "Spike")],
                                  "station_id int, date date, observed string, predicted string")
    m = SC.confusion_matrix(pairs).collect()
    assert len(m) == 64 and sum(r["events"] for r in m) == 1


@pytest.mark.parametrize("shape,sigma,level", [(-0.1, 21.251534, 139.427226), (0.1, 17.695264, 164.498393)])
def test_tail_fit_worked_example(spark, shape, sigma, level):
    gusts = [61, 63, 65, 68, 72, 76, 83, 91, 104, 120]
    cp = spark.createDataFrame([(1, "convective", float(g)) for g in gusts],
                               "station_id int, storm_group string, windgust double")
    fit = EX.fit_gpd(cp, shape=shape).withColumn("years", F.lit(10))
    r = fit.first()
    assert r["mu"] == 61.0 and r["sigma"] == pytest.approx(sigma, abs=1e-5)
    lv = EX.return_levels(fit, [100]).first()
    assert lv["level"] == pytest.approx(level, abs=1e-5)
    levels = [x["level"] for x in EX.return_levels(fit).orderBy("period").collect()]
    assert levels == sorted(levels)


def test_tail_fit_needs_two_distinct_values(spark):
    cp = spark.createDataFrame([(1, "convective", 70.0), (1, "convective", 70.0)],
                               "station_id int, storm_group string, windgust double")
    assert EX.fit_gpd(cp).first()["sigma"] is None


def test_histogram_folds_top_edge(spark):
    cp = spark.createDataFrame([(60.0, "convective"), (197.5, "convective"), (200.0, "convective")],
                               "windgust double, storm_group string")
    h = CLIM.gust_histogram(cp).collect()
    assert len(h) == 55 and sum(r["count"] for r in h) == 2
    assert sum(r["density"] for r in h) * 2.5 == pytest.approx(1.0)
    last = [r for r in h if r["bin_low"] == 195.0][0]
    assert last["count"] == 1


def test_quantile_classes_share_ties(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0.1, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7])],
                               "station_id int, share_convective double")
    out = {r["station_id"]: r for r in CLIM.quantile_classes(df, "share_convective").collect()}
    assert out[0]["map_class"] == out[1]["map_class"] == 1 and out[0]["lower"] is None
    assert out[7]["map_class"] == 7 and out[7]["upper"] is None


def test_lookup_events_returns_each_row_once(spark):
    series = spark.createDataFrame([(1, dt.date(2020, 1, 1), t, float(t)) for t in (-1, 0, 1)]
                                   + [(2, dt.date(2020, 1, 1), 0, 5.0)],
                                   "station_id int, date date, tdiff int, windgust double")
    keys = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 1))],
                                 "station_id int, date date")
    assert EV.lookup_events(series, keys).count() == 3


def test_station_scope_fill_runs_across_events(spark):
    # two made-up events of one station: the second starts with a gap that
    # the station-wide fill bridges from the first event's last value
    rows = [(1, dt.date(2020, 1, 1), -1, 10.0), (1, dt.date(2020, 1, 1), 0, 20.0),
            (1, dt.date(2020, 1, 2), -1, None), (1, dt.date(2020, 1, 2), 0, 40.0)]
    series = spark.createDataFrame(rows, "station_id int, date date, tdiff int, windgust double")
    pick = {(r["date"].day, r["tdiff"]): r["windgust"] for r in EV.fill_within_events(series, ["windgust"]).collect()}
    assert pick[(2, -1)] == 40.0
    pick = {(r["date"].day, r["tdiff"]): r["windgust"] for r in EV.fill_along_stations(series, ["windgust"]).collect()}
    assert pick[(2, -1)] == 30.0


def test_merged_classes_score_as_one(spark):
    pairs = spark.createDataFrame([(1, dt.date(2020, 1, 1), "Spike", "Front down"),
                                   (1, dt.date(2020, 1, 2), "Front down", "Front down")],
                                  "station_id int, date date, observed string, predicted string")
    assert SC.skill_scores(pairs).first()["accuracy"] == 0.5
    merged = SC.merge_classes(pairs, {"Spike": "Front down"})
    assert SC.skill_scores(merged).first()["accuracy"] == 1.0


def test_scott_bandwidth_and_sweep_bands(spark):
    cp = spark.createDataFrame([(float(v), "Thunderstorm", "convective") for v in (60, 70, 80, 90)],
                               "windgust double, storm_type string, storm_group string")
    s = float(np.std([60, 70, 80, 90], ddof=1))
    r = EX.gust_density(cp, rule="scott").first()
    assert r["bandwidth"] == pytest.approx(s * 4 ** -0.2)
    summary = spark.createDataFrame([(0.8, 0.1, 0.5, 0.2, 0.6, 0.05)],
                                    "accuracy_mean double, accuracy_std double, heidke_mean double, "
                                    "heidke_std double, gerrity_mean double, gerrity_std double")
    b = SC.with_bands(summary).first()
    assert b["accuracy_lo"] == pytest.approx(0.7) and b["gerrity_hi"] == pytest.approx(0.65)
