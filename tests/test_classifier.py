"""The random-kernel classifier: kernel banks are reproducible and prefix-
stable, the split ignores partitioning, and the classifier separates made-up
storm shapes it has not seen."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from squall.operators import classify as CL
from squall.operators.kernels import KernelBank, blocks, draw_kernels


def test_kernels_depend_only_on_seed_and_index():
    many = draw_kernels(7, 0, 1300, 4, 121)
    for a, b in zip(many, draw_kernels(7, 480, 1020, 4, 121)):
        assert np.array_equal(a[480:1020], b)
    length, dilation, padding, _, w = many
    assert set(length) == {7, 9, 11} and dilation.min() == 1 and (dilation <= 120 // (length - 1)).all()
    assert set(np.unique(padding == 0)) == {True, False}
    assert np.allclose(w.sum(axis=2), 0.0) and not w[:, :, 7:][length == 7].any()
    assert set((np.abs(w).sum(axis=2) > 0).sum(axis=1)) == {1, 2, 3, 4}


def test_smaller_bank_is_a_prefix_of_a_larger_one():
    x = np.random.default_rng(0).normal(size=(5, 4, 121))
    full = KernelBank(3, 0, 50, 4, 121).transform(x)
    part = KernelBank(3, 0, 20, 4, 121).transform(x)
    tail = KernelBank(3, 20, 50, 4, 121).transform(x)
    assert np.allclose(full[:, :40], part) and np.allclose(full[:, 40:], tail)


def test_transform_matches_direct_convolution():
    x = np.random.default_rng(1).normal(size=(2, 4, 121))
    bank = KernelBank(5, 0, 30, 4, 121)
    got = bank.transform(x)
    for k, (length, dilation, padding, bias, w) in enumerate(zip(*draw_kernels(5, 0, 30, 4, 121))):
        for n in range(2):
            xp = np.pad(x[n], ((0, 0), (padding, padding)))
            out_len = xp.shape[1] - (length - 1) * dilation
            conv = np.array([sum((w[:, j] * xp[:, t + j * dilation]).sum() for j in range(length)) + bias
                             for t in range(out_len)])
            assert got[n, 2 * k] == pytest.approx((conv > 0).mean())
            assert got[n, 2 * k + 1] == pytest.approx(conv.max())


def test_blocks_cover_the_bank_once():
    assert blocks(1000, 300) == [(0, 300), (300, 600), (600, 900), (900, 1000)] and blocks(5, 9) == [(0, 5)]


def _labelled(spark, n):
    return spark.createDataFrame(
        [(i % 7, dt.date(2000, 1, 1) + dt.timedelta(days=i), "Thunderstorm" if i % 2 else "Synoptic storm")
         for i in range(n)], "station_id int, date date, storm_type string")


def test_holdout_split_is_exact_and_ignores_partitioning(spark):
    lab = _labelled(spark, 53)
    a = CL.holdout_split(lab, seed=1000)
    b = CL.holdout_split(lab.repartition(5).orderBy(F.rand(3)), seed=1000)
    test_a = {(r["station_id"], r["date"]) for r in a.filter("split = 'test'").collect()}
    test_b = {(r["station_id"], r["date"]) for r in b.filter("split = 'test'").collect()}
    assert len(test_a) == 10 and test_a == test_b and a.count() == 53


def _storms(rng, kind, n):
    """Made-up event tensors: a sharp isolated gust spike, or a slow ramp
    with a pressure fall, plus noise."""
    t = np.arange(121) - 60
    out = []
    for _ in range(n):
        if kind == 0:
            gust = 40 + 50 * np.exp(-(t / 3.0) ** 2)
            temp = -4 * (t > 0) + 0.0
            stnp = 1.5 * (t > 0) + 0.0
        else:
            gust = 50 + 30 / (1 + np.exp(-t / 20.0))
            temp = 0.02 * t
            stnp = -0.03 * t
        dp = 0.5 * temp
        ch = np.stack([gust, temp, stnp, dp]) + rng.normal(scale=[[1.0], [0.2], [0.1], [0.2]], size=(4, 121))
        out.append([list(map(float, c)) for c in ch])
    return out


def test_classifier_separates_made_up_storm_shapes(spark):
    rng = np.random.default_rng(11)
    rows = []
    for kind, label in ((0, "Thunderstorm"), (1, "Synoptic storm")):
        for i, ch in enumerate(_storms(rng, kind, 30)):
            rows.append((kind, dt.date(2001, 1, 1) + dt.timedelta(days=i), label, ch))
    df = spark.createDataFrame(rows, "station_id int, date date, storm_type string, channels array<array<double>>")
    train = df.filter(F.dayofmonth("date") % 3 != 0)
    test = df.filter(F.dayofmonth("date") % 3 == 0)
    scaler = spark.createDataFrame([(c, 0.0, 1.0, 1.0) for c in CL.K.CLASSIFIER_CHANNELS],
                                   "channel string, mean double, std double, scale double")
    model = CL.fit_ridge_kernel_classifier(train, scaler, n_kernels=200, seed=1, block_size=100)
    scored = CL.decision_scores(model, test.select("station_id", "date", "channels"))
    pred = scored.join(test.select("station_id", "date", F.col("storm_type").alias("obs")), ["station_id", "date"])
    acc = pred.select(F.avg((F.col("storm_type") == F.col("obs")).cast("double"))).first()[0]
    assert acc >= 0.9
    again = CL.decision_scores(model, test.select("station_id", "date", "channels").repartition(3))
    a = {(r["station_id"], r["date"]): r["storm_type"] for r in scored.collect()}
    b = {(r["station_id"], r["date"]): r["storm_type"] for r in again.collect()}
    assert a == b
    cs = CL.class_scores(scored, model.classes)
    assert cs.groupBy("station_id", "date").agg(F.sum(F.col("winner").cast("int")).alias("w")).filter(
        "w != 1").count() == 0


def test_sweep_fits_every_size_and_repeat(spark):
    rng = np.random.default_rng(12)
    rows = []
    for kind, label in ((0, "Thunderstorm"), (1, "Synoptic storm")):
        for i, ch in enumerate(_storms(rng, kind, 16)):
            rows.append((kind, dt.date(2002, 1, 1) + dt.timedelta(days=i), label, ch))
    df = spark.createDataFrame(rows, "station_id int, date date, storm_type string, channels array<array<double>>")
    train = df.filter(F.dayofmonth("date") % 4 != 0)
    test = df.filter(F.dayofmonth("date") % 4 == 0)
    scaler = spark.createDataFrame([(c, 0.0, 1.0, 1.0) for c in CL.K.CLASSIFIER_CHANNELS],
                                   "channel string, mean double, std double, scale double")
    preds = CL.kernel_sweep_predictions(train, test, scaler, sizes=[60, 150], repeats=2, seed=3)
    acc = {(r["repeat"], r["n_kernels"]): r["acc"] for r in preds.groupBy("repeat", "n_kernels").agg(
        F.avg((F.col("observed") == F.col("predicted")).cast("double")).alias("acc")).collect()}
    assert set(acc) == {(0, 60), (0, 150), (1, 60), (1, 150)}
    assert min(acc.values()) >= 0.9


def test_penalty_is_the_best_of_leave_one_out_refits():
    """More features than events: the closed form against fits without each event."""
    rng = np.random.default_rng(21)
    for noise in (0.1, 3.0, 30.0):
        x = rng.normal(size=(14, 60))
        y = np.sign(x[:, :1] + noise * rng.normal(size=(14, 1)))
        alphas, errors = (0.1, 10.0, 1000.0), []
        for a in alphas:
            err = 0.0
            for i in range(len(x)):
                k = np.arange(len(x)) != i
                m, c = x[k].mean(axis=0), y[k].mean(axis=0)
                w = np.linalg.solve((x[k] - m).T @ (x[k] - m) + a * np.eye(60), (x[k] - m).T @ (y[k] - c))
                err += float((((x[i] - m) @ w + c - y[i]) ** 2).sum())
            errors.append(err)
        z = x - x.mean(axis=0)
        assert CL._ridge_dual(z @ z.T, y, alphas)[1] == alphas[int(np.argmin(errors))]


def test_products_of_events_come_in_bounded_slices():
    z = np.random.default_rng(3).normal(size=(25, 6))
    slices = list(CL.gram_slices(z, size=10))
    assert [(first, g.shape) for first, g in slices] == [(0, (10, 25)), (10, (10, 25)), (20, (5, 25))]
    np.testing.assert_allclose(np.vstack([g for _, g in slices]), z @ z.T)


def test_events_are_read_from_arrow_in_bounded_slices():
    x = np.random.default_rng(3).normal(size=(150, 4, 5))
    batch = pa.RecordBatch.from_arrays([pa.array(range(150)), pa.array([dt.date(2020, 1, 1)] * 150), pa.array(x.tolist())],
                                       names=["station_id", "date", "channels"])
    slices = list(CL.event_arrays([batch.slice(10)], 4))
    assert [len(a) for _, a in slices] == [part.num_rows for part, _ in slices] == [64, 64, 12]
    assert np.array_equal(np.concatenate([a for _, a in slices]), x[10:])


def test_fit_uses_a_bounded_draw_of_the_labels(spark):
    rows = [(i, dt.date(2003, 1, 1), "Spike", [[float(i)]]) for i in range(30)]
    df = spark.createDataFrame(rows, "station_id int, date date, storm_type string, channels array<array<double>>")
    drawn = [r["station_id"] for r in CL._collect_events(df, 7)]
    assert len(drawn) == 7 and drawn == sorted(drawn)
    assert drawn == [r["station_id"] for r in CL._collect_events(df.repartition(5), 7)]


def test_broadcast_fit_equals_numpy_ridge(spark):
    rng = np.random.default_rng(31)
    rows = []
    for kind, label in ((0, "Thunderstorm"), (1, "Synoptic storm")):
        for i, ch in enumerate(_storms(rng, kind, 8)):
            rows.append((kind, dt.date(2004, 1, 1) + dt.timedelta(days=i), label, ch))
    df = spark.createDataFrame(rows, "station_id int, date date, storm_type string, channels array<array<double>>")
    scaler = spark.createDataFrame([(c, 0.0, 1.0, 1.0) for c in CL.K.CLASSIFIER_CHANNELS],
                                   "channel string, mean double, std double, scale double")
    model = CL.fit_ridge_kernel_classifier(df, scaler, n_kernels=40, seed=9, block_size=20,
                                           alphas=(3.0,))
    # the same problem in NumPy: normalised series, kernel features, per-feature
    # standardisation, +1/-1 targets centred per class, primal ridge
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    x = np.array([r[3] for r in ordered])
    x = (x - x.mean(axis=2, keepdims=True)) / (x.std(axis=2, keepdims=True) + 1e-8)
    f = KernelBank(9, 0, 40, 4, 121).transform(x)
    sd = f.std(axis=0)
    z = (f - f.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
    y = np.array([[1.0 if r[2] == c else -1.0 for c in model.classes] for r in ordered])
    w = np.linalg.solve(z.T @ z + 3.0 * np.eye(z.shape[1]), z.T @ (y - y.mean(axis=0)))
    want = z @ w + y.mean(axis=0)
    got = {(r["station_id"], r["date"]): r["scores"] for r in CL.decision_scores(model, df).collect()}
    for k, r in enumerate(ordered):
        assert np.allclose(got[(r[0], r[1])], want[k], rtol=1e-6, atol=1e-8)
