"""Random-kernel ridge classifier of storm types.

Training set size is bounded by hand labelling, not by the network, and by the
documented ``max_events``. The labelled tensors are broadcast and the work is
split by kernel block across executors:

* fit: each task draws one block of kernels, transforms every training event,
  standardises the block's features and returns its share of the
  events-by-events Gram matrix; the shares are summed on the executors. The
  driver solves the ridge problem on that bounded matrix, choosing the penalty
  by leave-one-out error, then a second pass turns the dual coefficients into a
  per-feature weight table.
* predict: every event of the network streams through ``mapInPandas`` in
  bounded chunks; the features are computed and scored on the fly, never
  stored or shuffled.
* sweep: one task per repeat applies the largest bank once and cuts the features
  at each size; the Gram matrix grows from size to size, and only predictions
  leave the task."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators.kernels import KernelBank, blocks, cached_bank, normalise_series

KEY = ["station_id", "date"]
ALPHAS = tuple(np.logspace(-3, 3, 10))

# Most labelled events that a fit uses: their tensors (4 x 121 doubles each) are
# broadcast, and the driver solves on the events x events Gram matrix (800 MB at
# this bound). Hand-labelled sets are far smaller.
MAX_TRAINING_EVENTS = 10_000
TRAINING_SEED = 23

# Kernels that one task of the fit applies. Every block cuts its windows anew, so a
# few large blocks cost less than many small ones.
FIT_BLOCK = 1250
GRAM_ROWS = 1024


# ---------------------------------------------------------------- split and scaling

def holdout_split(labelled: DataFrame, n_max: int = 200, fraction: float = 0.2,
                  seed: int = 1000) -> DataFrame:
    """Exactly n = least(n_max, floor(events * fraction)) events for testing,
    chosen by a seeded hash of the event key, so the split ignores row order
    and partitioning. The draw is a top-n (each partition keeps its n best,
    then they merge), so no task sees more than n candidates."""
    h = F.xxhash64(F.lit(seed), "station_id", "date")
    n_test = min(n_max, math.floor(labelled.count() * fraction))
    # the n_test smallest (hash, key) pairs: a bounded top-n, planned as a
    # per-partition top-n merged once; at most n_max keys are broadcast back
    top = (labelled.select(*KEY).withColumn("_h", h).orderBy("_h", *KEY).limit(n_test)
           .select(*KEY, F.lit(True).alias("_test")))
    return labelled.join(F.broadcast(top), KEY, "left").select(
        *labelled.columns,
        F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def channel_scaler(complete: DataFrame, train_keys: DataFrame,
                   channels: list[str] | None = None) -> DataFrame:
    """Mean and population standard deviation of each channel over the
    training events' rows; scale is the std, or 1 when it is 0."""
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    rows = complete.join(train_keys.select(*KEY), KEY, "left_semi")
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c)
                       for c in channels])
    stacked = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}.mean").alias("mean"),
                 F.col(f"{c}.std").alias("std")) for c in channels])).alias("s")).select("s.*")
    return stacked.withColumn(
        "scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def tensor_scaler(tensors: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """As :func:`channel_scaler`, over every minute of the given event arrays."""
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    values = tensors.select(F.posexplode("channels").alias("at", "v")).select("at", F.explode("v").alias("x"))
    names = F.element_at(F.array(*[F.lit(c) for c in channels]), F.col("at") + 1)
    stats = values.groupBy(names.alias("channel")).agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return stats.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def _by_channel(rows: DataFrame, scaler: DataFrame, channels: list[str] | None, of) -> DataFrame:
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    known = zip(channels, *_scaler_arrays(scaler.collect(), channels))
    return rows.withColumns({c: of(F.col(c), F.lit(float(mean)), F.lit(float(scale))) for c, mean, scale in known})


def standardize(rows: DataFrame, scaler: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Each channel less its mean, divided by its scale."""
    return _by_channel(rows, scaler, channels, lambda v, mean, scale: (v - mean) / scale)


def restore(scaled: DataFrame, scaler: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Takes :func:`standardize` back: the channels in their own units."""
    return _by_channel(scaled, scaler, channels, lambda v, mean, scale: v * scale + mean)


# Events whose kernel features are held in memory at once by one task:
# 64 events x 20000 features is 10 MB, whatever the Arrow batch size.
FEATURE_CHUNK = 64


def event_chunks(batches, size: int = FEATURE_CHUNK):
    """Splits pandas batches of events into chunks of at most ``size`` rows,
    so the features of a chunk are computed, used and dropped before the
    next one."""
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start:start + size]


def _scaler_arrays(scaler_rows, channels) -> tuple[np.ndarray, np.ndarray]:
    by = {r["channel"]: r for r in scaler_rows}
    mean = np.array([by[c]["mean"] if by.get(c) and by[c]["mean"] is not None else 0.0
                     for c in channels])
    scale = np.array([by[c]["scale"] if by.get(c) and by[c]["scale"] is not None else 1.0
                      for c in channels])
    return mean, scale


def _prepare(channels_col, mean, scale, normalise: bool) -> np.ndarray:
    return _scaled(np.stack([np.stack([np.asarray(ch, dtype=float) for ch in ev]) for ev in channels_col]), mean, scale, normalise)


def event_arrays(batches, n_channels: int, size: int = FEATURE_CHUNK):
    """Cuts Arrow batches (station_id, date, channels) into slices of at most ``size``
    events, each with its (events, channels, minutes) array: the numbers are read where
    Arrow keeps them, not as one Python object per series of a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            values = part.column(2).flatten().flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, n_channels, -1)


def _scaled(x: np.ndarray, mean, scale, normalise: bool) -> np.ndarray:
    x = (x - mean[None, :, None]) / scale[None, :, None]
    return normalise_series(x) if normalise else x


# ---------------------------------------------------------------- ridge solve

def _ridge_dual(gram: np.ndarray, y: np.ndarray, alphas=ALPHAS):
    """Dual ridge coefficients on centred features: picks the penalty with
    the smallest leave-one-out squared error (closed form from the eigen-
    decomposition of the Gram matrix). Returns (coef, alpha)."""
    n = len(y)
    yc = y - y.mean(axis=0, keepdims=True)
    lam, q = np.linalg.eigh(gram)
    lam = np.clip(lam, 0.0, None)
    qty = q.T @ yc
    best = None
    for a in alphas:
        inv = 1.0 / (lam + a)
        coef = q @ (inv[:, None] * qty)
        # the constant direction of centred features is the intercept's, not the penalty's
        diag = np.einsum("ij,j,ij->i", q, inv, q) - 1.0 / (n * a)
        err = float(((coef / diag[:, None]) ** 2).sum())
        if best is None or err < best[0] - 1e-12 * abs(best[0]):
            best = (err, coef, a)
    return best[1], best[2]


def _targets(labels: list[str], classes: list[str]) -> np.ndarray:
    y = -np.ones((len(labels), len(classes)))
    for i, lab in enumerate(labels):
        y[i, classes.index(lab)] = 1.0
    return y


# ---------------------------------------------------------------- model

@dataclass
class RidgeKernelModel:
    seed: int
    n_kernels: int
    classes: list[str]
    intercept: np.ndarray
    alpha: float
    normalise: bool
    channels: list[str]
    series_length: int
    scaler: DataFrame
    weights: DataFrame  # feature, mean, scale, w array<double>

    def meta(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.seed, self.n_kernels, self.classes, [float(v) for v in self.intercept],
              float(self.alpha), self.normalise, self.channels, self.series_length)],
            "seed int, n_kernels int, classes array<string>, intercept array<double>, "
            "alpha double, normalise boolean, channels array<string>, series_length int")

    def save(self, path: str) -> None:
        spark = self.weights.sparkSession
        self.meta(spark).write.parquet(f"{path}/meta")
        self.scaler.write.parquet(f"{path}/scaler")
        self.weights.write.parquet(f"{path}/weights")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RidgeKernelModel":
        m = spark.read.parquet(f"{path}/meta").first()
        return RidgeKernelModel(
            m["seed"], m["n_kernels"], list(m["classes"]), np.array(m["intercept"]), m["alpha"],
            m["normalise"], list(m["channels"]), m["series_length"],
            spark.read.parquet(f"{path}/scaler"), spark.read.parquet(f"{path}/weights"))


def _collect_events(train: DataFrame, max_events: int) -> list:
    """Labelled events for the fit, in key order: all of them, or the
    ``max_events`` that a seeded hash of the event key ranks first."""
    drawn = train.select(*KEY, "storm_type", "channels").orderBy(
        F.xxhash64(*KEY, F.lit(TRAINING_SEED)), *KEY).limit(max_events).collect()
    return sorted(drawn, key=lambda r: (r["station_id"], r["date"]))


def _collect_training(train: DataFrame, max_events: int) -> tuple[list, list]:
    rows = _collect_events(train, max_events)
    return [r["channels"] for r in rows], [r["storm_type"] for r in rows]


def gram_slices(z: np.ndarray, size: int = GRAM_ROWS):
    """The rows of ``z @ z.T``, at most ``size`` at a time, each slice with the number
    of its first row. The whole product of 10,000 events takes 800 MB."""
    for first in range(0, len(z), size):
        yield first, z[first:first + size] @ z.T


def fit_ridge_kernel_classifier(
    train: DataFrame, scaler: DataFrame, n_kernels: int = 10_000, seed: int = 0,
    block_size: int = FIT_BLOCK, normalise: bool = True, channels: list[str] | None = None,
    classes_order: list[str] | None = None, max_events: int = MAX_TRAINING_EVENTS,
    alphas: tuple[float, ...] = ALPHAS,
) -> RidgeKernelModel:
    """Fit on labelled tensors (station_id, date, storm_type, channels). The
    ridge problem is solved in its dual form with the penalty chosen from
    ``alphas`` by leave-one-out error. ``max_events`` bounds the labelled rows
    that the fit uses, see :func:`_collect_events`."""
    spark = train.sparkSession
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    order = K.STORM_CLASSES if classes_order is None else classes_order
    tensors, labels = _collect_training(train, max_events)
    if not labels:
        raise ValueError("no labelled events to train on")
    classes = [c for c in order if c in set(labels)] + sorted(set(labels) - set(order))
    mean, scale = _scaler_arrays(scaler.collect(), channels)
    x = _prepare(tensors, mean, scale, normalise)
    n, n_ch, length = x.shape
    bx = spark.sparkContext.broadcast(x)
    parts = blocks(n_kernels, block_size)
    block_df = spark.range(0, len(parts), 1, len(parts))  # one block of kernels per task

    def standardised(xa, start, stop):
        f = cached_bank(seed, start, stop, n_ch, length).transform(xa)
        mu = f.mean(axis=0)
        sd = f.std(axis=0)
        sd = np.where(sd == 0, 1.0, sd)
        # in place: a copy is as large as the features
        f -= mu
        f /= sd
        return f, mu, sd

    def gram_rows(it):
        xa = bx.value
        for pdf in it:
            for start, stop in (parts[b] for b in pdf["id"]):
                z, _, _ = standardised(xa, start, stop)
                for first, g in gram_slices(z):
                    yield pd.DataFrame({"i": np.arange(first, first + len(g)), "start": start, "row": list(g)})

    rows = block_df.mapInPandas(gram_rows, "i long, start int, row array<double>")
    # block shares are summed in kernel order, so the sum (and the model)
    # does not depend on which task finished first
    parts_i = F.sort_array(F.collect_list(F.struct("start", "row")))
    summed = rows.groupBy("i").agg(parts_i.alias("rows")).select(
        "i", F.aggregate("rows", F.array_repeat(F.lit(0.0), n),
                         lambda acc, r: F.zip_with(acc, r["row"], lambda a, b: a + b)).alias("row"))
    gram = np.zeros((n, n))
    for r in summed.collect():
        gram[r["i"]] = r["row"]
    y = _targets(labels, classes)
    coef, alpha = _ridge_dual(gram, y, alphas)
    bcoef = spark.sparkContext.broadcast(coef)
    n_cls = len(classes)

    def weight_rows(it):
        xa = bx.value
        for pdf in it:
            for start, stop in (parts[b] for b in pdf["id"]):
                z, mu, sd = standardised(xa, start, stop)
                w = z.T @ bcoef.value
                yield pd.DataFrame({
                    "feature": np.arange(2 * start, 2 * stop),
                    "mean": mu, "scale": sd, "w": list(w.reshape(-1, n_cls)),
                })

    weights = block_df.mapInPandas(
        weight_rows, "feature long, mean double, scale double, w array<double>")
    return RidgeKernelModel(seed, n_kernels, classes, y.mean(axis=0), alpha, normalise,
                            channels, length, scaler, weights)


def _model_arrays(model: RidgeKernelModel):
    w = model.weights.orderBy("feature").collect()
    mu = np.array([r["mean"] for r in w])
    sd = np.array([r["scale"] for r in w])
    coef = np.array([r["w"] for r in w])
    mean, scale = _scaler_arrays(model.scaler.collect(), model.channels)
    return mu, sd, coef, mean, scale


def decision_scores(model: RidgeKernelModel, tensors: DataFrame) -> DataFrame:
    """(station_id, date, storm_type, scores) for every event: scores in the
    model's class order and the winning class. Features are computed for a few
    events at a time and discarded."""
    spark = tensors.sparkSession
    mu, sd, coef, mean, scale = _model_arrays(model)
    b = spark.sparkContext.broadcast((mu, sd, coef, mean, scale))
    seed, n_k, norm = model.seed, model.n_kernels, model.normalise
    classes, intercept = model.classes, model.intercept
    n_ch, length = len(model.channels), model.series_length

    def score(it):
        mu_, sd_, coef_, mean_, scale_ = b.value
        bank = cached_bank(seed, 0, n_k, n_ch, length)
        for part, x in event_arrays(it, n_ch):
            z = bank.transform(_scaled(x, mean_, scale_, norm))
            z -= mu_
            z /= sd_
            s = z @ coef_ + intercept
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([classes[k] for k in s.argmax(axis=1)], pa.string()),
                 pa.array(list(s), pa.list_(pa.float64()))], names=[*KEY, "storm_type", "scores"])

    return tensors.select(*KEY, "channels").mapInArrow(
        score, "station_id int, date date, storm_type string, scores array<double>")


def kernel_feature_table(tensors: DataFrame, scaler: DataFrame, n_kernels: int = 10_000,
                         seed: int = 0, normalise: bool = True,
                         channels: list[str] | None = None) -> DataFrame:
    """(station_id, date, features) for every event: the kernel features the
    classifier sees, after channel scaling and (optionally) per-series
    normalisation. Element 2k is kernel k's share of positive outputs and
    2k + 1 its maximum. Computed per chunk of events on the executors."""
    spark = tensors.sparkSession
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    b = spark.sparkContext.broadcast(_scaler_arrays(scaler.collect(), channels))
    n_ch = len(channels)

    def transform(it):
        mean, scale = b.value
        for pdf in event_chunks(it):
            x = _prepare(pdf["channels"], mean, scale, normalise)
            f = cached_bank(seed, 0, n_kernels, n_ch, x.shape[2]).transform(x)
            yield pd.DataFrame({"station_id": pdf["station_id"].to_numpy(),
                                "date": pdf["date"].to_numpy(), "features": list(f)})

    return tensors.select(*KEY, "channels").mapInPandas(
        transform, "station_id int, date date, features array<double>")


def class_scores(scored: DataFrame, classes: list[str]) -> DataFrame:
    """One row per event and class with its decision score and the winner."""
    names = F.array(*[F.lit(c) for c in classes])
    return scored.select(*KEY, "storm_type", F.posexplode("scores").alias("_k", "score")).select(
        *KEY, F.get(names, F.col("_k")).alias("_class"), "score",
        (F.get(names, F.col("_k")) == F.col("storm_type")).alias("winner"),
    ).withColumnRenamed("_class", "storm_type")


# ---------------------------------------------------------------- sweep

def kernel_sweep_predictions(
    train: DataFrame, test: DataFrame, scaler: DataFrame, sizes: list[int] | None = None,
    repeats: int = 50, seed: int = 0, normalise: bool = True,
    channels: list[str] | None = None, max_events: int = MAX_TRAINING_EVENTS,
) -> DataFrame:
    """Test-set predictions of models fitted at each kernel count, ``repeats``
    times with fresh kernel draws. Returns (repeat, n_kernels, station_id,
    date, observed, predicted, seconds); ``seconds`` is what a fit of that size alone
    takes: its share of the largest bank's transform, and its own solve."""
    spark = train.sparkSession
    sizes = K.SWEEP_SIZES if sizes is None else sizes
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    tr_t, tr_y = _collect_training(train, max_events)
    te_rows = _collect_events(test, max_events)
    if not tr_t or not te_rows:
        return spark.createDataFrame(
            [], "repeat int, n_kernels int, station_id int, date date, observed string, "
                "predicted string, seconds double")
    mean, scale = _scaler_arrays(scaler.collect(), channels)
    x_tr = _prepare(tr_t, mean, scale, normalise)
    x_te = _prepare([r["channels"] for r in te_rows], mean, scale, normalise)
    n_tr, n_ch, length = x_tr.shape
    classes = [c for c in K.STORM_CLASSES if c in set(tr_y)] + sorted(set(tr_y) - set(K.STORM_CLASSES))
    y = _targets(tr_y, classes)
    bx = spark.sparkContext.broadcast((x_tr, x_te, y))
    keys = {"station_id": [r["station_id"] for r in te_rows], "date": [r["date"] for r in te_rows],
            "observed": [r["storm_type"] for r in te_rows]}

    def fit_and_predict(it):
        x_train, x_test, targets = bx.value
        # single precision halves the time of the kernels and cannot be seen in a score
        both = np.concatenate([x_train, x_test]).astype(np.float32)
        for rep in (int(r) for pdf in it for r in pdf["id"]):
            t0 = time.perf_counter()
            f = KernelBank(seed + rep, 0, max(sizes), n_ch, length).transform(both)
            per_kernel = (time.perf_counter() - t0) / max(sizes)
            g, done, spent = np.zeros((n_tr, len(both))), 0, 0.0  # train rows x (train + test) columns
            for size in sorted(sizes):
                t0 = time.perf_counter()
                part = f[:, 2 * done:2 * size].astype(float)
                sd = part[:n_tr].std(axis=0)
                part = (part - part[:n_tr].mean(axis=0)) / np.where(sd == 0, 1.0, sd)
                g += part[:n_tr] @ part.T
                done, spent = size, spent + time.perf_counter() - t0
                t0 = time.perf_counter()
                coef, _ = _ridge_dual(g[:, :n_tr], targets)
                s = g[:, n_tr:].T @ coef + targets.mean(axis=0)
                yield pd.DataFrame({
                    "repeat": rep, "n_kernels": size, **keys, "predicted": [classes[k] for k in s.argmax(axis=1)],
                    "seconds": per_kernel * size + spent + time.perf_counter() - t0})

    # smaller banks are prefixes of larger ones, so each size costs only its extra kernels
    return spark.range(0, repeats, 1, repeats).mapInPandas(
        fit_and_predict, "repeat int, n_kernels int, station_id int, date date, observed string, "
                         "predicted string, seconds double")
