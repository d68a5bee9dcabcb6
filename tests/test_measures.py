"""Exact quantiles, densities at the events, fills along stations, lineage and scaling
against NumPy and hand-worked cases. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from squall.operators import classify as CL
from squall.operators import climatology as CLIM
from squall.operators import events as EV
from squall.operators import extremes as EX
from squall.operators import peaks as PK
from squall.operators.lineage import peak_files
from squall.operators.quantiles import exact_quantiles

DAY = dt.date(2020, 1, 1)


def test_quantiles_equal_numpy(spark):
    random_numbers = np.random.default_rng(8)
    groups = {"smooth": random_numbers.normal(size=30_000), "ties": np.round(random_numbers.normal(size=20_000)), "one": np.array([4.5]),
              "two": np.array([1.0, 2.0]), "same": np.full(5000, 7.0), "tail": random_numbers.pareto(0.3, 9000)}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    shares = [0.0, 0.05, 0.25, 0.5, 0.95, 0.9999, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v", shares).collect()
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        assert np.allclose(r["quantiles"], np.quantile(groups[r["g"]], shares), rtol=1e-12, atol=0)


def test_metrics_of_a_type_count_nulls(spark):
    features = spark.createDataFrame([(1, DAY, 1.0, None), (2, DAY, 3.0, None), (3, DAY, 9.0, 1.0)], "station_id int, date date, a double, b double")
    classes = spark.createDataFrame([(1, DAY, "Spike"), (2, DAY, "Spike"), (4, DAY, "Spike")], "station_id int, date date, storm_type string")
    got = {r["feature"]: tuple(r)[2:] for r in CLIM.class_metrics(features, classes, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx((2, 2, 2.0, 1.1, 1.5, 2.0, 2.5, 2.9)) and got["b"] == (2, 0) + (None,) * 6


def test_density_errs_by_one_percent_at_most(spark):
    random_numbers = np.random.default_rng(3)
    groups = {"smooth": random_numbers.normal(50, 9, 3000), "far": np.r_[random_numbers.normal(size=2000), 3.0, 4.0, 5.0, 80.0, -1e6],
              "steps": np.repeat([1.0, 2.0, 9.0], [500, 2, 7]), "pair": np.array([1.0, 2.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("same", 1.0), ("same", 1.0), ("lone", 2.0), ("pair", None)]
    got = EX.own_density(spark.createDataFrame(rows, "g string, value double"), ["g"]).collect()
    assert len(got) == sum(map(len, groups.values()))
    for name, v in groups.items():
        iqr = np.subtract(*np.quantile(v, [0.75, 0.25]))
        s = np.std(v, ddof=1)
        h = 1.059 * (s if iqr == 0 else min(s, iqr / 1.349)) * len(v) ** -0.2
        own = np.array([(r["value"], r["density"]) for r in got if r["g"] == name])
        true = np.exp(-0.5 * ((own[:, :1] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.abs(own[:, 1] / true - 1).max() < 0.01


def test_fill_along_stations_equals_interpolation(spark):
    draw, rows, want = random.Random(1), [], {}
    for station in range(4):
        series = []
        for day in range(12):
            for tdiff in sorted(draw.sample(range(-60, 61), draw.choice([1, 5, 30]))):
                gap = draw.random() < 0.6 or 4 < day < 8 or station == 3
                series.append((station, DAY + dt.timedelta(days=3 * day), tdiff, None if gap else draw.uniform(0, 99)))
        known = [(i, r[3]) for i, r in enumerate(series) if r[3] is not None]
        for i, r in enumerate(series):
            want[r[:3]] = np.interp(i, *zip(*known)) if known else None
        rows += series
    df = spark.createDataFrame(rows, "station_id int, date date, tdiff int, windgust double").withColumn("note", EV.F.lit("kept"))
    got = EV.fill_along_stations(df.repartition(9), ["windgust"]).collect()
    assert len(got) == len(rows) and got[0]["note"] == "kept"
    for r in got:
        true = want[(r["station_id"], r["date"], r["tdiff"])]
        assert r["windgust"] is None if true is None else r["windgust"] == pytest.approx(true)


def test_lineage_of_a_window_that_crosses_two_files(spark):
    at = lambda day, hour, minute=0: dt.datetime(2020, 1, day, hour, minute)
    rows = [(1, at(1, 23, 0), 50.0, "a"), (1, at(1, 23, 59), None, "b"), (1, at(2, 0, 30), 90.0, "b"), (1, at(2, 2, 30), 10.0, "c"),
            (1, at(2, 2, 31), 10.0, "d"), (1, at(3, 0, 0), None, "e"), (1, at(1, 22, 29), 20.0, "f"), (2, at(2, 0, 30), 60.0, "g")]
    record = spark.createDataFrame([(s, t.date(), t, g, f) for s, t, g, f in rows],
                                   "station_id int, date date, ts timestamp_ntz, windgust double, source_file string")
    for c in set(PK.PEAK_COLUMNS) - set(record.columns):
        record = record.withColumn(c, EV.F.lit(None).cast("double"))
    got = {(r["station_id"], r["date"].day, r["source_file"]): (r["n_rows"], r["first_ts"], r["last_ts"], r["has_peak"])
           for r in peak_files(record, PK.daily_peaks(record)).collect()}
    # the peak of 2 January reaches back over midnight to 22:30; that of 1 January on to 01:00
    assert got == {
        (1, 1, "f"): (1, at(1, 22, 29), at(1, 22, 29), False), (1, 1, "a"): (1, at(1, 23), at(1, 23), True),
        (1, 1, "b"): (2, at(1, 23, 59), at(2, 0, 30), False), (1, 2, "a"): (1, at(1, 23), at(1, 23), False),
        (1, 2, "b"): (2, at(1, 23, 59), at(2, 0, 30), True), (1, 2, "c"): (1, at(2, 2, 30), at(2, 2, 30), False),
        (1, 2, "d"): (1, at(2, 2, 31), at(2, 2, 31), False), (2, 2, "g"): (1, at(2, 0, 30), at(2, 0, 30), True)}


def test_scaling_and_back(spark):
    rows = spark.createDataFrame([(1, DAY, 1.0, 5.0), (1, DAY, 4.0, 5.0), (1, DAY, None, 5.0)], "station_id int, date date, a double, b double")
    scaler = CL.channel_scaler(rows, rows.limit(1), ["a", "b"])
    scaled = CL.standardize(rows, scaler, ["a", "b"])
    assert sorted((r["a"] is None, r["a"], r["b"]) for r in scaled.collect()) == [(False, -1.0, 0.0), (False, 1.0, 0.0), (True, None, 0.0)]
    assert sorted(map(str, CL.restore(scaled, scaler, ["a", "b"]).collect())) == sorted(map(str, rows.collect()))
