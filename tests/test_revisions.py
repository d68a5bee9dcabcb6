"""Changes of the stored catalogue, errors of return levels and the review of hand
labels, each against a plain computation of the same thing."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators import catalogue as CAT
from squall.operators import extremes as EX
from squall.operators import label_review as LR
from squall.operators import peaks as PK
from squall.operators.kernels import KernelBank, draw_kernels
from squall.plans import deliveries as D
from squall.plans.jobs import Run
from tests.conftest import data_dir

CATALOGUE = "datetimeUTC timestamp_ntz, datetimeLST timestamp_ntz, stnNum int, " + ", ".join(
    f"{c} double" for c in CAT.CATALOGUE_NAMES[3:16]) + ", stormType string, category string"


def _row(station, day, gust=70.0, kind="Spike", hour=3):
    at = dt.datetime(2015, 1, day, hour)
    return (at, at + dt.timedelta(hours=10), station, gust, None, *[1.5] * 11, kind, "convective")


def _states(spark):
    before = [_row(1, 1), _row(1, 2), _row(1, 3), _row(2, 1), _row(2, 2, gust=None)]
    after = [_row(1, 1), _row(1, 2, gust=70.0 * (1 + 1e-12)), _row(1, 3, hour=4), _row(2, 2), _row(3, 5, kind="Front up")]
    return spark.createDataFrame(before, CATALOGUE), spark.createDataFrame(after, CATALOGUE)


def test_changes_name_added_changed_and_removed_rows(spark):
    before, after = _states(spark)
    rows = {(r["stnNum"], r["date"].day): r for r in CAT.catalogue_changes(before, after).collect()}
    assert {k: r["change"] for k, r in rows.items()} == {(1, 3): "changed", (2, 1): "removed", (2, 2): "changed", (3, 5): "added"}
    assert rows[1, 3]["datetimeUTC"].hour == 4 and rows[2, 1]["windgust"] == 70.0 and rows[2, 2]["windgust"] == 70.0
    assert CAT.catalogue_changes(after, after).count() == 0


def test_an_updated_catalogue_needs_no_second_update(spark):
    root = tempfile.mkdtemp(prefix="squall-catalogue-")
    before, after = _states(spark)
    days = before.unionByName(after).select(F.col("stnNum").alias("station_id"), F.to_date("datetimeUTC").alias("date")).distinct()
    D.publish_catalogue(before, f"{root}/store")
    assert D.update_catalogue(f"{root}/store", days, after, root).count() == 4
    assert CAT.catalogue_changes(D.stored_catalogue(spark, f"{root}/store", after), after).count() == 0
    assert D.update_catalogue(f"{root}/store", days, after, root).count() == 0
    # a withdrawn row may come back
    assert [r["change"] for r in D.update_catalogue(
        f"{root}/store", days.where("station_id = 2"), before.where("stnNum = 2"), root).orderBy("date").collect()] == ["added", "changed"]


def test_changes_after_a_delivery_equal_those_of_a_full_rebuild(spark):
    d = data_dir("sf0.01")
    r = Run.open(spark, d, job="catalogue_update", class_source="predictions")
    record = D.refreshed_record(r)
    peaks = PK.daily_peaks(record)
    radius = max(K.EVENT_HALF_WIDTH, K.RATIO_HALF_WIDTH)
    windows = PK.peak_windows(record, peaks, radius, radius, PK.WINDOW_COLUMNS)
    rebuilt = CAT.storm_catalogue(PK.describe_windows(windows, peaks), D.storm_types_of(r, windows))

    def keys(rows):
        return sorted((x["stnNum"], x["date"], x["change"], x["stormType"]) for x in rows.collect())
    want = keys(CAT.catalogue_changes(r.catalogue, rebuilt))
    assert want and keys(D.catalogue_update(spark, d)) == want


def _level(samples, years, period, xi=K.GPD_SHAPE):
    """A return level by bisection in plain Python; None for fewer than two distinct samples."""
    if len(set(samples)) < 2:
        return None
    mu, n = min(samples), len(samples)
    y = [x - mu for x in samples]
    lo, hi = -xi * max(y), 1e4
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if (1 + xi) * sum(v / (mid + xi * v) for v in y) > n else (lo, mid)
    return mu + lo / xi * ((period * n / years) ** xi - 1)


def test_return_level_errors_equal_refits_without_each_year(spark):
    rng = np.random.default_rng(5)
    # station 1 has a year without samples and one sample outside its record; 2 has one
    # year; 3 loses all but one value with its second year
    records = {1: (2001, 2006), 2: (2001, 2001), 3: (2001, 2002)}
    samples = [(1, int(y), float(g)) for y, g in zip(rng.choice([2001, 2002, 2003, 2005, 2006], 60), rng.integers(60, 120, 60))]
    samples += [(1, 1990, 131.0), (2, 2001, 70.0), (2, 2001, 80.0), (3, 2001, 70.0), (3, 2002, 75.0), (3, 2002, 90.0)]
    peaks = spark.createDataFrame([(s, dt.date(y, 6, 1), g, "convective") for s, y, g in samples] + [(1, dt.date(2002, 1, 1), 99.0, None)],
                                  "station_id int, date date, windgust double, storm_group string")
    stations = spark.createDataFrame([(s, *span) for s, span in records.items()], "stnNum int, stnDataStartYear int, stnDataEndYear int")
    rates = stations.selectExpr("stnNum AS station_id", "stnDataEndYear - stnDataStartYear + 1 AS record_years")
    levels = EX.return_levels(EX.gpd_fits(peaks, rates))
    found = {(r["station_id"], r["period"]): r for r in EX.return_level_errors(peaks, stations, levels).collect()}
    assert len(found) == 3 * len(K.RETURN_PERIODS)
    for (station, period), r in found.items():
        first, last = records[station]
        own = [(y, g) for s, y, g in samples if s == station]
        assert r["level"] == pytest.approx(_level([g for _, g in own], last - first + 1, period))
        without = [_level([g for y, g in own if y != out], last - first, period) for out in range(first, last + 1)] if last > first else [None]
        if None in without:
            assert r["std_error"] is None
        else:
            b, mean = len(without), sum(without) / len(without)
            assert r["std_error"] == pytest.approx(math.sqrt((b - 1) / b * sum((v - mean) ** 2 for v in without)))
    assert {s for (s, _), r in found.items() if r["std_error"] is not None} == {1}


def _bank_rows(spark, n=40, length=121):
    """Drawn kernels in the form of the stored bank."""
    lengths, dilations, paddings, bias, w = draw_kernels(3, 0, n, 4, length)
    rows = [(k, int(lengths[k]), int(dilations[k]), bool(paddings[k] > 0), float(bias[k]),
             *[w[k, c, :lengths[k]].tolist() if w[k, c].any() else None for c in range(4)]) for k in range(n)]
    return spark.createDataFrame(rows, "kernel_id long, length int, dilation int, padded boolean, bias double, " + ", ".join(
        f"{c} array<double>" for c in K.CLASSIFIER_CHANNELS))


def test_labels_are_scored_by_fits_on_all_other_events(spark):
    rng = np.random.default_rng(1)
    kinds = ["Spike", "Front up", "Spike", "Thunderstorm"] * 4
    x = rng.normal(size=(16, 4, 121)).cumsum(axis=2)
    events = spark.createDataFrame(
        [(i, dt.date(2015, 1, 1), "network", k, v.tolist()) for i, (k, v) in enumerate(zip(kinds, x))],
        "station_id int, date date, source string, storm_type string, channels array<array<double>>")
    bank = _bank_rows(spark)
    found = LR.label_review(events, bank, penalty=10.0).orderBy("station_id").collect()
    f = KernelBank(3, 0, 40, 4, 121).transform(x)
    sd = f.std(axis=0)
    z = (f - f.mean(axis=0)) / np.where(sd < 1e-9, 1.0, sd)
    classes = sorted(set(kinds))
    for i, r in enumerate(found):
        rest = np.arange(16) != i
        scores = []
        for c in classes:
            y = np.where(np.array(kinds)[rest] == c, 1.0, -1.0)
            centre = z[rest].mean(axis=0)
            zc = z[rest] - centre
            w = np.linalg.solve(zc.T @ zc + 10.0 * np.eye(zc.shape[1]), zc.T @ (y - y.mean()))
            scores.append(y.mean() + (z[i] - centre) @ w)
        assert r["label_score"] == pytest.approx(scores[classes.index(kinds[i])])
        assert r["suggested"] == classes[int(np.argmax(scores))] and r["best_score"] == pytest.approx(max(scores))
        assert r["doubtful"] == (r["suggested"] != kinds[i])
    assert LR.label_review(events.limit(1), bank).count() == 0
    with pytest.raises(ValueError):
        LR.label_review(events, bank, max_events=15)
