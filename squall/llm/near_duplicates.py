"""Near-duplicate documents by MinHash with tensored banding.

A text's set holds its distinct word shingles. Instead of a fresh band of
MinHash values for each table, two small collections of half keys are drawn and
table (i, j) is keyed by the i-th half key of the first and the j-th of the
second: ``halves**2`` tables cost ``2 * halves`` half keys. Two texts that meet
in any table are compared, first on a parity sketch that can only rule out, and
last on their full sets, so every link is exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.components import connected_components
from squall.llm.tables import per_batch, small_side, stored
from squall.llm.text_hash import ORDER_WEIGHTS, U, scramble, shingles

SKETCH_WORDS = 16
TILE_ROWS = 4096
PAIR_BLOCK = 1 << 17


def signatures(docs: DataFrame, words: int, halves: int, per_half: int, seed: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit identity of the set,
    ``2 * halves`` half keys and a parity sketch of 1024 bits."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, 2 * halves * per_half, dtype=U) * U(2) + U(1)
    slot = np.arange(2 * halves).astype(U)

    def of(batch):
        sizes, first, second, keys, sketches = [], [], [], [], []
        for s, _ in shingles(batch.column(1), words):
            sizes.append(len(s))
            first.append(s.sum(dtype=U))
            second.append(scramble(s ^ U(0x5851F42D4C957F2D)).sum(dtype=U))
            if len(s):
                low = np.full(len(factors), ~U(0))
                for at in range(0, len(s), 4096):
                    np.minimum(low, np.multiply.outer(factors, s[at:at + 4096]).min(1), out=low)
                low = (low.reshape(-1, per_half) * ORDER_WEIGHTS[:per_half]).sum(1, dtype=U)
                keys.append(scramble(low + slot))
                odd = np.bincount((s >> U(54)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            else:
                keys.append(np.zeros(2 * halves, U))
                sketches.append(np.zeros(SKETCH_WORDS, np.int64))
        flat = lambda rows, n: pa.ListArray.from_arrays(
            np.arange(0, n * len(rows) + 1, n, dtype=np.int32), np.concatenate(rows).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, U).view(np.int64)),
             pa.array(np.array(second, U).view(np.int64)), flat(keys, 2 * halves), flat(sketches, SKETCH_WORDS)],
            ["doc_id", "n_shingles", "set_a", "set_b", "half_keys", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch(of), "doc_id long, n_shingles long, set_a long, set_b long, half_keys array<long>, sketch array<long>")


def table_rows(sets: DataFrame, halves: int) -> DataFrame:
    """Every (document, table key) that could meet another document. A half key
    that one document alone has cannot, so only shared half keys are combined."""
    half = sets.select("doc_id", F.posexplode("half_keys").alias("slot", "half"))
    shared = half.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    own = half.join(shared, "half").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("slot") < halves, F.col("half"))).alias("left"),
        F.collect_list(F.when(F.col("slot") >= halves, F.col("half"))).alias("right"))
    return own.where("size(left) > 0 and size(right) > 0").join(
        sets.select("doc_id", "n_shingles", "sketch"), "doc_id")


def close_pairs(rows: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """(a, b), a > b, for documents of different components that share a table
    key and that neither set sizes nor sketches rule out. The parity sketches of
    two sets differ in at most as many bits as the sets differ in elements.
    Without ``all_pairs``, each document gives only its partner with the smallest
    id in a table. A key with more than ``TILE_ROWS`` documents is cut into
    blocks, and each pair of blocks is a key of its own."""
    keyed = rows.select(
        "doc_id", "n_shingles", "component", "sketch", F.explode("left").alias("l"), "right").select(
        "doc_id", "n_shingles", "component", "sketch", "l", F.explode("right").alias("r")).select(
        F.xxhash64("l", "r").alias("key"), "doc_id", "n_shingles", "component", "sketch")
    light = rows.select("component", F.explode("left").alias("l"), "right").select(
        "component", "l", F.explode("right").alias("r")).select(F.xxhash64("l", "r").alias("key"), "component")
    sizes = light.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("c0"),
                                     F.max("component").alias("c1")).where("c0 <> c1").select(
        "key", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks"))
    tiled = keyed.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        F.when(F.col("blocks") == 1, -1).when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"),
        "doc_id", "n_shingles", "component", "sketch")

    def compare(tile, side, ids, n, component, sketch):
        """Rows sorted by tile: each against the rows 1, 2, ... places later in its tile."""
        last = np.searchsorted(tile, tile, "right")
        at = np.arange(len(tile))
        found, step = [], 1
        while len(at := at[at + step < last[at]]):
            for lo in range(0, len(at), PAIR_BLOCK):
                x = at[lo:lo + PAIR_BLOCK]
                y = x + step
                k = (component[x] != component[y]) & ((side[x] < 0) | (side[x] != side[y]))
                k &= np.minimum(n[x], n[y]) * 100 >= percent * np.maximum(n[x], n[y])
                x, y = x[k], y[k]
                apart = np.bitwise_count(sketch[x] ^ sketch[y]).sum(1, dtype=np.int64)
                k = apart * (100 + percent) <= (100 - percent) * (n[x] + n[y])
                if k.any():
                    found.append(np.stack([np.maximum(ids[x[k]], ids[y[k]]), np.minimum(ids[x[k]], ids[y[k]]), tile[x[k]]]))
            step += 1
        if not found:
            return None
        a, b, t = np.concatenate(found, 1)
        if not all_pairs:
            order = np.lexsort((b, a, t))
            a, b, t = a[order], b[order], t[order]
            keep = np.r_[True, (a[1:] != a[:-1]) | (t[1:] != t[:-1])]
            a, b = a[keep], b[keep]
        return np.unique(np.stack([a, b]), axis=1)

    def search(batches):
        rest = None
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            cols.append(batch.column(5).flatten().to_numpy().view(U).reshape(-1, SKETCH_WORDS))
            if rest is not None:
                cols = [np.concatenate(p) for p in zip(rest, cols)]
            cut = int(np.searchsorted(cols[0], cols[0][-1])) if len(cols[0]) else 0
            rest = [c[cut:] for c in cols]
            if cut and (pairs := compare(*[c[:cut] for c in cols])) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        if rest is not None and (pairs := compare(*rest)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "a long, b long").distinct()


def exact_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * |both| >= percent * |either|."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        small_side(wanted, 16), "doc_id", "left_semi")

    def of(batch):
        sets = [s.view(np.int64) for s, _ in shingles(batch.column(1), words)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    sets = stored(texts.mapInArrow(per_batch(of), "id long, items array<long>"), "shingle_sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
    common = both.select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("n"),
                         (F.size("x") + F.size("y")).cast("long").alias("total"))
    return common.where(F.col("n") * (100 + percent) >= percent * F.col("total")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, halves: int = 12,
                    per_half: int = 2, seed: int = 11) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``
    (doc_id, text; other columns are ignored). Documents are linked when their
    shingle sets reach ``percent`` similarity; ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks that document. Null and empty
    texts have empty sets and stand alone. ``doc_id`` must be unique and not null.

    Documents with equal sets count as one from the start. Candidates are
    compared in two turns: the first links each document to one close partner a
    table, the second compares what still lies in different components, so a
    large group of copies costs few comparisons on full sets and no link between
    components is missed once a pair meets in a table. At a similarity of 0.8 a
    pair fails to meet in any of the 144 tables with probability 1e-5."""
    sig = stored(signatures(docs, words, halves, per_half, seed), "signatures")
    same = sig.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("twin"))
    twins = stored(sig.select("doc_id", "n_shingles", "set_a", "set_b").join(
        same, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("twin", "doc_id").alias("twin")), "twins")
    sets = sig.join(twins.where("twin = doc_id and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")
    rows = stored(table_rows(sets, halves), "table_rows")
    first = stored(close_pairs(rows.withColumn("component", F.col("doc_id")), percent, False), "first_pairs")
    links = stored(exact_links(docs, first, words, percent), "first_links")
    parts = stored(connected_components(links), "components")
    placed = rows.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    second = stored(close_pairs(placed, percent, True).join(first, ["a", "b"], "left_anti"), "second_pairs")
    if second.count():
        links = links.unionByName(exact_links(docs, second, words, percent))
        parts = stored(connected_components(links), "components")
    return twins.join(parts.select(F.col("id").alias("twin"), "component"), "twin", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "twin").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
