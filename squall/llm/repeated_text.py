"""Removal of long passages that occur more than once, by bucket-pointer refinement.

A suffix array would sort every offset of the corpus. Here each string of
``length`` bytes is represented by its smallest q-gram (by hash), which equal
strings share at the same place, so the initial q-gram buckets hold one offset
in about sixty. A bucket with one member is settled. The others are refined by
the bucket identifiers of later offsets: the strings around an anchor are cut
into blocks, a block's identifier covers all of its strings, and only blocks
that share a bucket without being equal are cut again, down to single strings.
All buckets are counted by pre-aggregated groupings, so a passage in a third of
all documents is no single task's work."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import among, fits, per_batch, small_side, stored
from squall.llm.text_hash import BYTE_CODES, U, power_tables, scramble, text_chunks

GRAM = 50
PIECE = 1 << 18
PLACE = U((1 << 20) - 1)
BLOCKS = (16, 1)
RUN = "core long, whole long, doc_id long, lo long, hi long, anchor long"


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, U)
    np.add.accumulate(BYTE_CODES[data] * power_tables(len(data))[0][:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray, salt) -> np.ndarray:
    """Hash of the bytes from ``lo`` to ``hi``, wherever they stand."""
    return scramble((sums[hi] - sums[lo]) * power_tables(len(sums))[1][lo] + np.asarray(salt).astype(U) * U(0x9E3779B97F4A7C55))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...] | None:
    """Runs of neighbouring string starts that share one smallest q-gram, as
    (bucket, whole, text index, first start, last start, anchor)."""
    if len(data) < length:
        return None
    sums = prefix_sums(data)
    grams = scramble((sums[gram:] - sums[:-gram]) * power_tables(len(data))[1][:len(data) - gram + 1])
    best = sliding_minimum((grams & ~PLACE) | np.arange(len(grams), dtype=U), length - gram + 1)
    anchor = (best & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[1:][text]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    lo = np.flatnonzero(new & inside)
    hi = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside)
    at = anchor[lo]
    return grams[at], range_hashes(sums, lo, hi + length, at - lo), text[lo], lo, hi, at


def pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """(place, bytes, text offsets): a chunk of several texts as it is, a single
    long text in pieces that hold each of its strings once."""
    if len(offsets) > 2:
        yield 0, data, offsets
    else:
        for at in range(0, max(len(data) - length, 0) + 1, PIECE):
            piece = data[at:at + PIECE + length - 1]
            yield at, piece, np.array([0, len(piece)])


def runs_of(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def of(batch):
        ids = batch.column(0).to_numpy()
        for row, data, offsets in text_chunks(batch.column(1), PIECE):
            for base, piece, bounds in pieces(data, offsets, length):
                found = anchored_runs(piece, bounds, length, gram)
                if found is not None:
                    core, whole, text, lo, hi, anchor = found
                    start = bounds[text] - base
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (core.view(np.int64), whole.view(np.int64), ids[row + text],
                                               lo - start, hi - start, anchor - start)],
                        ["core", "whole", "doc_id", "lo", "hi", "anchor"])

    return docs.mapInArrow(per_batch(of), RUN)


def with_texts(docs: DataFrame, side: DataFrame, items: str) -> DataFrame:
    """(doc_id, text, items) of the documents in ``side``. Where that is too large to
    broadcast, only the texts of its documents are shuffled."""
    if fits(side, 40, items):
        return docs.join(F.broadcast(side), "doc_id").select("doc_id", "text", items)
    return docs.where(among(side, "doc_id")).join(side, "doc_id").select("doc_id", "text", items)


def blocks_of(docs: DataFrame, runs: DataFrame, length: int, width: int) -> DataFrame:
    """The given runs cut into blocks of ``width`` starts, counted from the
    anchor. A block's bucket covers the bytes that all its strings have in common."""
    by_doc = stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi", "anchor")).alias("runs")), "open_runs")

    def of(batch):
        ids, runs = batch.column(0).to_numpy(), batch.column(2)
        bounds = np.r_[0, np.cumsum(runs.value_lengths().to_numpy())]
        lo, hi, anchor = (x.to_numpy() for x in runs.flatten().flatten())
        for row, data, offsets in text_chunks(batch.column(1), 1):
            sums = prefix_sums(data)
            part = slice(bounds[row], bounds[row + 1])
            first, last, at = lo[part], hi[part], anchor[part]
            near = (at - last) // width
            n = (at - first) // width - near + 1
            each = np.repeat(np.arange(len(n)), n)
            block = near[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            top = at[each] - width * block
            start, end = np.maximum(first[each], top - width + 1), np.minimum(last[each], top)
            shared_end = top + length // 2 if width == 1 else top - width + 1 + length
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (range_hashes(sums, top, shared_end, block).view(np.int64),
                                       range_hashes(sums, start, end + length, at[each] - start).view(np.int64),
                                       np.full(len(each), ids[row]), start, end, at[each])],
                ["core", "whole", "doc_id", "lo", "hi", "anchor"])

    return with_texts(docs, by_doc, "runs").mapInArrow(per_batch(of), RUN)


def repeated_starts(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(doc_id, lo, hi): ranges of starts whose strings also start elsewhere."""
    runs = runs_of(docs, length, gram)
    buckets = stored(runs.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "buckets")
    level = stored(runs.join(small_side(buckets, 16), "core"), "runs")
    found = []
    for width in (*BLOCKS, None):
        groups = stored(level.groupBy("core", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "lo", "hi", "anchor")).alias("at")), "groups")
        equal = groups.where("n > 1").select("core", "whole")
        found.append(level.join(equal, ["core", "whole"]).select("doc_id", "lo", "hi"))
        if width is None:
            break
        unlike = groups.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
        level = stored(blocks_of(docs, groups.join(unlike, "core").select("at.*"), length, width), "blocks")
    return found[0].unionByName(found[1]).unionByName(found[2])


def remove_repeats(docs: DataFrame, length: int = 200, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text, kept_sha256) for every row
    of ``docs`` (doc_id, text; other columns are ignored). Texts count as UTF-8
    bytes, null as empty. Every byte covered by a string of ``length`` bytes that
    also starts anywhere else, in the same text or another, is removed; strings
    are judged on the input. ``kept_text`` is binary, as a cut may fall inside a
    character. ``doc_id`` must be unique and not null; ``gram`` must be below ``length``."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    starts = repeated_starts(docs, length, gram).groupBy("doc_id").agg(
        F.collect_list(F.struct("lo", "hi")).alias("runs"))

    def merge(batch):
        runs = batch.column(1)
        bounds = np.r_[0, np.cumsum(runs.value_lengths().to_numpy())]
        lo, hi = (x.to_numpy() for x in runs.flatten().flatten())
        spans = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            order = np.argsort(lo[a:b], kind="stable")
            start, end = lo[a:b][order], np.maximum.accumulate(hi[a:b][order] + length)
            new = np.r_[True, start[1:] > end[:-1]]
            spans.append(np.stack([start[new], end[np.r_[new[1:], True]]], 1).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], ["doc_id", "spans"])

    spans = stored(starts.mapInArrow(per_batch(merge), "doc_id long, spans array<long>"), "spans")

    def cut(batch):
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data, spans = text.as_buffer() if text.is_valid else b"", spans.as_py() or []
            data, edges = memoryview(data), [0, *spans, len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans) // 2, kept, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], [
            "doc_id", "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"])

    if fits(spans, 16, "spans"):
        rows = docs.join(F.broadcast(spans), "doc_id", "left").select("doc_id", "text", "spans")
    else:  # texts without a repeat stay where they are
        repeating = among(spans, "doc_id")
        rows = docs.where(repeating).join(spans, "doc_id", "left").select("doc_id", "text", "spans").unionByName(
            docs.where(~repeating).withColumn("spans", F.lit(None).cast("array<long>")))
    return rows.mapInArrow(per_batch(cut),
                           "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string")
