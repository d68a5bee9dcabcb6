"""Phrases whose words keep company: frequent word sequences scored by how rarely
their parts occur apart.

Each word opens one window of ``LONGEST`` words, padded where its piece of text
ends. Only these longest windows are counted; a ROLLUP over their columns sums
them to the counts of all shorter phrases, since a phrase occurs once for every
window that it opens.

Most windows hold a rare pair or triple of words and can open no frequent phrase
beyond it. Two first passes find the pairs and triples that may be frequent, and
windows are padded from the first rare one on. Both are counted by hash, so a count
can only be too high: this shortens the shuffle and never changes a result."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.tables import stored
from squall.llm.text_hash import ORDER_WEIGHTS, U, scramble, text_chunks, word_hashes, word_spans

LONGEST = 4
WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]
CHUNK_BYTES = 2 << 20
GROUP_CHARS = 16 << 20  # text whose pairs one task merges
FILTER_BYTES = 16 << 20  # of all filters together
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANK = BREAK | np.isin(np.arange(256), list(b" \t"))


def batch_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of a batch's rows (lang, text): the distinct words, each word's
    place among them, whether the next word follows it in the same piece, its
    language as a number, and the names of the languages."""
    langs = batch.column(0).fill_null("und").dictionary_encode()
    lang_of = langs.indices.to_numpy(zero_copy_only=False)
    for row, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
        data = LOWER[data]
        start, end = word_spans(data, offsets, BLANK)
        if not len(start):
            continue
        text = data[~BLANK[data]]
        ends = np.concatenate([[0], np.cumsum(end - start)])
        words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        words = words.dictionary_encode()
        breaks = np.cumsum(BREAK[data], dtype=np.int32)[start]
        doc = np.searchsorted(offsets, start, "right") - 1
        joined = np.append((breaks[1:] == breaks[:-1]) & (doc[1:] == doc[:-1]), False)
        yield (words.dictionary, words.indices.to_numpy(), joined, lang_of[row + doc], langs.dictionary)


def split_hash(hashes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of a run of words, and the 32 bits that stand for it there."""
    return ((hashes >> U(32)) % U(groups)).astype(np.int64), (hashes & U(0xFFFFFFFF)).astype(np.uint32)


def held_runs(found: tuple, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3 and 4 words, at every word: whether the run that it opens lies in
    one piece and holds no run that ``filters``, the first for pairs, rule out, and its hash."""
    words, at, held, lang, langs = found
    _, data, offsets = next(text_chunks(words, 1 << 62))
    one = word_hashes(data, offsets)[0][at]
    total = pd.util.hash_array(np.array(langs.to_pylist(), dtype=object), categorize=False)[lang] + one * ORDER_WEIGHTS[0]
    for size in range(2, LONGEST + 1):
        total = total + np.append(one[size - 1:], np.zeros(min(size - 1, len(one)), U)) * ORDER_WEIGHTS[size - 1]
        hashes = scramble(total)
        if size - 2 < len(filters):
            chosen = filters[size - 2]  # a row for each group
            group, key = split_hash(hashes, len(chosen))
            key %= np.uint32(8 * chosen.shape[1])
            held = held & (chosen[group, key >> 3] >> (7 - (key & 7)).astype(np.uint8) & 1).astype(bool)
        yield held, hashes
        held = held & np.append(held[1:], False)


def frequent_runs(texts: DataFrame, least: int, groups: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bit filter for each group of runs one word longer than those of the last filter
    of ``shorter``: set for every run that occurs ``least`` times or more, and few others."""
    top = min(least, 255)
    bits = 8 * max(1, min(1 << 19, FILTER_BYTES // groups))
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches):
        for batch in batches:
            for found in batch_words(batch):
                held, hashes = next(islice(held_runs(found, known.value), len(known.value), None))
                runs, n = np.unique(hashes[held], return_counts=True)
                group, key = split_hash(runs, groups)
                order = np.argsort(group, kind="stable")
                key, n = key[order], np.minimum(n, top).astype(np.uint8)[order]
                edges = np.searchsorted(group[order], np.arange(groups + 1))
                there = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(there), *[pa.array([a[edges[g]:edges[g + 1]].tobytes() for g in there], pa.binary())
                                        for a in (key, n)]], ["group", "keys", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
        n = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = keys[first][np.add.reduceat(n[order], first, dtype=np.int64) >= top]
        seen = np.zeros(bits, bool)
        seen[often % bits] = True
        return pa.table({"group": rows["group"][:1], "seen": pa.array([np.packbits(seen).tobytes()], pa.binary())})

    merged = texts.mapInArrow(count, "group long, keys binary, counts binary").groupBy("group").applyInArrow(
        merge, "group long, seen binary").collect()
    filters = np.zeros((groups, bits // 8), np.uint8)
    for r in merged:
        filters[r["group"]] = np.frombuffer(r["seen"], np.uint8)
    return filters


def longest_windows(texts: DataFrame, least: int, groups: int) -> DataFrame:
    """(lang, w1 ... w4, n): how often each window occurs; '' pads it where its piece
    ends and where a run of two or three of its words occurs fewer than ``least`` times."""
    pairs = frequent_runs(texts, least, groups, [])
    filters = texts.sparkSession.sparkContext.broadcast([pairs, frequent_runs(texts, least, groups, [pairs])])

    def cut(batches):
        for batch in batches:
            for found in batch_words(batch):
                words, at, _, lang, langs = found
                columns, ahead = {"lang": lang, "w1": at}, np.append(at, np.zeros(LONGEST, at.dtype))
                for i, (held, _) in enumerate(held_runs(found, filters.value), 1):
                    columns[f"w{i + 1}"] = np.where(held, ahead[i:i + len(at)], at.dtype.type(len(words)))
                counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
                padded = pa.concat_arrays([words, pa.array([""], words.type)])
                texts_of = [langs.take(counted["lang"].combine_chunks())]
                texts_of += [padded.take(counted[w].combine_chunks()) for w in WINDOW]
                yield from pa.Table.from_arrays(
                    [*[t.cast(pa.string()) for t in texts_of], counted["count_all"]], ["lang", *WINDOW, "n"]).to_batches(1 << 16)

    rows = texts.mapInArrow(cut, ", ".join(f"{c} string" for c in ["lang", *WINDOW]) + ", n long")
    return rows.groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, words, phrase, n): every phrase of one to four words that occurs ``least``
    times or more in a language, and the number of all its words, where ``phrase`` is null."""
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    longest = stored(longest_windows(texts, least, 1 + chars // GROUP_CHARS), "phrase_windows")
    shorter = longest.rollup("lang", *WINDOW[:-1]).agg(F.sum("n").alias("n")).where("lang is not null").withColumn(
        WINDOW[-1], F.lit(None).cast("string"))
    words = F.filter(F.array(*WINDOW), lambda w: w.isNotNull())
    found = shorter.unionByName(longest).select("lang", words.alias("words"), "n")
    # a row that ends in padding counts windows too short for its length
    phrase = (F.get("words", F.size("words") - 1) != "") & (F.col("n") >= least)
    return found.where((F.size("words") == 0) | phrase).withColumn(
        "phrase", F.when(F.size("words") > 0, F.array_join("words", " ")))


def score(a: Column, parts: Column) -> Column:
    """floor(2000000 * a / parts) in exact arithmetic."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7)") * a.cast("decimal(19)"), parts.cast("decimal(20)"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, cover: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words
    of each language that occur ``least`` times or more.

    A phrase is scored at the cut between its words where this gives least:
    2,000,000 times its count ``a``, divided by the counts of its first part ``l`` and
    the rest ``r`` together; of equal cuts the first counts. Phrases that stand inside
    a longer one in ``cover`` percent of their occurrences or more are left out. ``n``
    is the number of words of the language.

    Words end at blanks and tabs, and phrases don't reach across ``.,;:!?`` or line
    ends. A-Z are lower-cased. Null languages are 'und', null texts are empty."""
    known = stored(phrase_counts(docs, least), "phrases")
    counts = known.where("phrase is not null")
    phrases = counts.where(F.size("words") > 1)
    part = lambda a, n: F.array_join(F.slice("words", a, n), " ")
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    best = cuts.withColumn("score", score(F.col("a"), F.col("l") + F.col("r"))).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("b")).select("lang", "phrase", "a", "b.l", "b.r", "b.score")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.array_join(F.slice("words", i, m), " "))))
    held = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    alone = best.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = known.where("phrase is null").select("lang", "n")
    return alone.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(total), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
