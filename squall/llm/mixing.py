"""Mixing sources to target weights by temperature.

The share of each source in the tokens is raised to an exponent and normalised.
The exponent is bisected until the mix meets a target entropy or no source is
repeated too often. The weights are then realised exactly: each source is read
in seeded permutations, epoch after epoch, until its budget is used up, and every
block of the mix holds each source by its weight."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.tables import small_side, stored

BUCKET_DOCS = 4096


def tempered(shares: np.ndarray, exponent: float) -> np.ndarray:
    weight = np.exp(exponent * (np.log(shares) - np.log(shares).max()))
    return weight / weight.sum()


def mixing_weights(tokens: np.ndarray, entropy: float, max_repeats: float) -> tuple[np.ndarray, float]:
    """(weights, exponent) for sources with ``tokens`` tokens, all positive. The
    exponent is the largest in [0, 1] at which the weights reach ``entropy`` as a
    share of the highest possible, but none below the smallest at which every
    source fits ``max_repeats`` readings when the least repeated is read once."""
    shares = tokens / tokens.sum()
    if len(shares) == 1:
        return np.ones(1), 1.0

    def spread(a):
        w = tempered(shares, a)
        return -(w * np.log(np.maximum(w, 1e-300))).sum() / math.log(len(w))

    def repeats(a):
        r = tempered(shares, a) / shares
        return r.max() / r.min()

    def bisect(enough_at_low):
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if enough_at_low(middle) else (low, middle)
        return low, high

    flat = 1.0 if spread(1.0) >= entropy else bisect(lambda a: spread(a) >= entropy)[0]
    least = 0.0 if repeats(0.0) <= max_repeats else bisect(lambda a: repeats(a) > max_repeats)[1]
    exponent = max(flat, least)
    return tempered(shares, exponent), exponent


def mix_sources(docs: DataFrame, keep: list[str], entropy: float = 0.98, max_repeats: float = 2.0,
                budget: float | None = None, block_tokens: int = 1 << 20, seed: int = 5) -> DataFrame:
    """``docs`` (doc_id, source, text) as a mix: the columns ``keep`` with
    n_tokens (words), epoch, block and mix_order, one row per reading of a document.

    Without a ``budget`` in tokens, the smallest one is used that reads every
    document at least once; a document whose reading would start within its
    source's budget is read whole. Within a block, rows follow ``mix_order``.
    A null source is a source of its own. Texts without words count as one
    token. ``doc_id`` must be unique: documents without one are left out. Sources are assumed to be few enough to list on the driver: one
    number each is collected, and no documents.

    Running totals are taken over hash buckets of a source and then inside each
    bucket, so a source with a third of all rows is many tasks' work."""
    words = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "."))
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(docs.select(F.col("doc_id"), F.coalesce("source", F.lit("")).alias("source_key"),
                               F.greatest(words, F.lit(1)).cast("long").alias("n_tokens"), draw.alias("draw")), "sized")
    totals = sized.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()
    if not totals:
        return docs.select(*keep, F.lit(0).cast("long").alias("n_tokens"), F.lit(0).alias("epoch"),
                           F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("mix_order"))
    tokens = np.array([r["tokens"] for r in totals], float)
    weights, _ = mixing_weights(tokens, entropy, max_repeats)
    total = budget if budget is not None else float((tokens / weights).max())
    plan = docs.sparkSession.createDataFrame(
        [(r["source_key"], int(r["tokens"]), float(w * total), -(-r["n"] // BUCKET_DOCS)) for r, w in zip(totals, weights)],
        "source_key string, tokens long, budget double, buckets long")
    # an epoch's order is the hash order of (document, epoch); buckets are equal ranges of it
    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("budget") / F.col("tokens") - 1e-9) - 1, F.lit(0)).cast("int")))
    read = sized.join(small_side(plan, 128), "source_key").withColumn("epoch", epochs).withColumn("draw", F.xxhash64("draw", "epoch")).withColumn(
        "bucket", F.floor((F.shiftrightunsigned("draw", 1) / float(1 << 63)) * F.col("buckets")))
    bucket = ["source_key", "epoch", "bucket"]
    before = read.groupBy(*bucket).agg(F.sum("n_tokens").alias("size")).withColumn(
        "before", F.sum("size").over(Window.partitionBy("source_key", "epoch").orderBy("bucket")) - F.col("size"))
    inside = Window.partitionBy(*bucket).orderBy(F.shiftrightunsigned("draw", 1), "doc_id")
    start = F.col("epoch") * F.col("tokens") + F.col("before") + F.sum("n_tokens").over(inside.rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("n_tokens")
    blocks = max(1, math.ceil(total / block_tokens))
    placed = stored(read.join(before.drop("size"), bucket).withColumn("start", start).where(F.col("start") < F.col("budget") - 1e-6).select(
        "doc_id", "n_tokens", "epoch", F.floor(F.col("start") / F.col("budget") * blocks).alias("block"),
        F.xxhash64("draw", F.lit(1)).alias("mix_order")), "mix")
    return docs.select("doc_id", *[c for c in keep if c != "doc_id"]).join(small_side(placed, 48), "doc_id").select(
        *keep, "n_tokens", "epoch", "block", "mix_order")
