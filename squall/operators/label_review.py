"""Review of hand labels: each labelled event is scored by a linear classifier that
was fitted on all other labelled events.

Leaving an event out needs no second fit. For a ridge classifier the score that an
event would get without itself follows from its residual and its leverage, both known
from the events x events matrix of feature products. Executors compute that matrix by
blocks of kernels; the driver solves it once for all events and classes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators.classify import MAX_TRAINING_EVENTS
from squall.operators.kernels import KERNEL_LENGTHS, KernelBank

KEY = ["station_id", "date"]
PENALTY = 1000.0
KERNELS_A_TASK = 1250
REVIEW_SCHEMA = ("station_id int, date date, source string, storm_type string, label_score double, "
                 "suggested string, best_score double, doubtful boolean")


def bank_of(kernels: pd.DataFrame, channels: list[str], series_length: int) -> KernelBank:
    """The kernels of table rows: a list of weights per channel, None where the kernel
    does not read the channel."""
    weights = np.zeros((len(kernels), len(channels), max(KERNEL_LENGTHS)))
    for c, name in enumerate(channels):
        for k, w in enumerate(kernels[name]):
            if w is not None:
                weights[k, c, :len(w)] = w
    return KernelBank.given(*(kernels[c].to_numpy() for c in ("length", "dilation", "padded", "bias")), weights, series_length)


def feature_products(x: np.ndarray, bank: DataFrame, channels: list[str]) -> np.ndarray:
    """Inner products between events over the features of every kernel, each feature
    centred and divided by its standard deviation. Blocks are added in kernel order,
    so the sum does not depend on which task ends first."""
    spark = bank.sparkSession
    series = spark.sparkContext.broadcast(x)

    def products(key, kernels):
        f = bank_of(kernels.sort_values("kernel_id"), channels, series.value.shape[2]).transform(series.value)
        sd = f.std(axis=0)
        z = (f - f.mean(axis=0)) / np.where(sd < 1e-9, 1.0, sd)
        return pd.DataFrame({"event": np.arange(len(z)), "block": key[0], "row": list(z @ z.T)})

    block = F.floor(F.col("kernel_id") / KERNELS_A_TASK).alias("block")
    rows = bank.groupBy(block).applyInPandas(products, "event long, block long, row array<double>")
    parts = F.sort_array(F.collect_list(F.struct("block", "row")))
    summed = rows.groupBy("event").agg(parts.alias("parts")).select("event", F.aggregate(
        "parts", F.array_repeat(F.lit(0.0), len(x)), lambda a, p: F.zip_with(a, p["row"], lambda u, v: u + v)).alias("row"))
    out = np.zeros((len(x), len(x)))
    for r in summed.toLocalIterator():
        out[r["event"]] = r["row"]
    series.unpersist()
    return out


def left_out_scores(products: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """What ridge regression with an unpenalised intercept, fitted on all other
    events, predicts for each event."""
    n = len(targets)
    inverse = np.linalg.inv(products + penalty * np.eye(n))
    residual = penalty * (inverse @ (targets - targets.mean(axis=0)))
    free = penalty * np.diag(inverse) - 1.0 / n  # one less the event's leverage
    return targets - residual / free[:, None]


def label_review(events: DataFrame, bank: DataFrame, penalty: float = PENALTY, channels: list[str] | None = None,
                 max_events: int = MAX_TRAINING_EVENTS) -> DataFrame:
    """One row per labelled event (station_id, date, source, storm_type, channels):
    the score of its own label, the type with the highest score (the first by name on
    a tie) and whether the two differ.

    Every event is reviewed. More than ``max_events`` are an error: their matrix would
    not fit the driver, and leaving some out would change every score. Fewer than two
    events give no rows."""
    spark = events.sparkSession
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    rows = events.select(*KEY, "source", "storm_type", "channels").limit(max_events + 1).collect()
    if len(rows) > max_events:
        raise ValueError(f"more than {max_events} labelled events; review them by parts or raise max_events")
    if len(rows) < 2:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    rows.sort(key=lambda r: (r["station_id"], r["date"]))
    classes = sorted({r["storm_type"] for r in rows})
    own = np.array([classes.index(r["storm_type"]) for r in rows])
    targets = np.where(own[:, None] == np.arange(len(classes)), 1.0, -1.0)
    x = np.array([r["channels"] for r in rows], dtype=float)
    scores = left_out_scores(feature_products(x, bank, channels), targets, penalty)
    best = scores.argmax(axis=1)
    return spark.createDataFrame(
        [(r["station_id"], r["date"], r["source"], r["storm_type"], float(s[o]), classes[b], float(s[b]), bool(b != o))
         for r, s, o, b in zip(rows, scores, own, best)], REVIEW_SCHEMA)
