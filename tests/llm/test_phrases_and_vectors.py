"""Collocations, fingerprints and whitening against brute-force versions, on the
stored tables and on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm.collocations import collocations
from squall.llm.fingerprints import (add_sketches, containment, edited_fingerprints, merge_sketches, resemblance,
                                     shingle_count, with_next_text)
from squall.llm.queries import company_phrases, text_fingerprints, whitened_vectors
from squall.llm.whitening import leading_components, polar_factor, whiten
from tests.conftest import data_dir
from tests.llm.test_documents import SCHEMA, odd_rows, shingle_set


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def collocations_by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i:i + m]] = max(inside[p[i:i + m]], a)
        ranked = []
        for p, a in found.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_equal_brute_force_on_odd_rows(spark):
    draw = random.Random(5)
    words = ["New", "york", "été", "a", "b", "c\x85d", "of", "the", "\x01"]
    texts = [" ".join(draw.choices(words, k=40)).replace("a b", draw.choice(["a. b", "a\tb", "a\nb"])) for _ in range(60)]
    texts += ["New York of the"] * 90 + [None, "", " \t\n", ".,;", "one", "x " * 20_000]
    rows = [(i, t, ["en", None, ""][i % 3], None, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((5, 40), (30, 2000), (300, 5)):
        got = sorted(map(tuple, collocations(docs, least, top).collect()))
        assert got == collocations_by_hand([(r[1], r[2]) for r in rows], least, top)
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_equal_brute_force(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, company_phrases(spark, data_dir(folder)).collect())) == collocations_by_hand(docs, 30, 2000)


def test_next_text_is_that_of_the_next_lower_id(spark):
    rows = odd_rows() + [(None, "no id", None, None, 1), (-5, "below", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ordered = sorted(rows, key=lambda r: -(1 << 63) if r[0] is None else r[0], reverse=True)
    expected = {r[0]: (r[1] or "", (n[1] or "")) for r, n in zip(ordered, ordered[1:] + ordered[:1])}
    got = with_next_text(docs).collect()
    assert len(got) == len(rows) and {r[0]: (r[1], r[2]) for r in got} == expected
    alone = with_next_text(docs.where("doc_id = 6")).collect()
    assert [(r[1] == r[2]) for r in alone] == [True] and with_next_text(docs.limit(0)).count() == 0
    repeats = with_next_text(docs.where("doc_id = 6").union(docs.where("doc_id = 6"))).collect()
    assert len(repeats) == 2


def test_edited_texts_and_estimates(spark):
    got = {r["doc_id"]: r for r in text_fingerprints(spark, data_dir("odd")).collect()}
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").orderBy(F.desc("doc_id")).collect()
    texts, gaps = [d["text"] or "" for d in docs], []
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for d, text, after in zip(docs, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got.pop(d["doc_id"])
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, other = (shingle_set(t, 5) for t in (text, edited, after))
        gaps += [r["near_edited"] - share(own, changed), r["near_next"] - share(own, other)]
        if len(own | changed) <= 128:
            assert r["near_edited"] == share(own, changed)
    assert not got and np.abs(gaps).max() < 0.2 and np.sqrt(np.mean(np.square(gaps))) < 0.05


def test_sketches_merge_and_estimate(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    texts = {r[0]: r[1] for r in odd_rows()}
    sketches = add_sketches(docs.select("doc_id", "text", "lang"), ["text"])
    union = {r["lang"]: r["n"] for r in merge_sketches(sketches, ["lang"], "text").select(
        "lang", shingle_count("text").alias("n")).collect()}
    for lang in ("en", None):
        true = len(set().union(*(shingle_set(r[1], 5) for r in odd_rows() if r[2] == lang)))
        assert abs(union[lang] / true - 1) < 0.3
    pairs = sketches.alias("a").join(sketches.alias("b"), F.expr("a.doc_id in (6, 9) and b.doc_id in (6, 8, 9)")).select(
        F.col("a.doc_id").alias("i"), F.col("b.doc_id").alias("j"), resemblance("a.text", "b.text").alias("r"),
        containment("a.text", "b.text").alias("c")).collect()
    for i, j, r, c in pairs:
        a, b = shingle_set(texts[i], 5), shingle_set(texts[j], 5)
        assert abs(r - len(a & b) / len(a | b)) < 0.15 and abs(c - len(a & b) / len(a)) < 0.25
    same = {r["doc_id"]: r["text"] for r in sketches.collect()}
    assert same[6] == same[7] and same[0] == same[1] == []


def test_divide_and_conquer_finds_eigenvectors():
    random_numbers = np.random.default_rng(2)
    for values in (np.r_[1e6, np.ones(9), np.zeros(5)], np.arange(40.0), np.ones(6), [3.0], np.geomspace(1, 1e-12, 30)):
        q = np.linalg.qr(random_numbers.normal(size=(len(values), len(values))))[0]
        a = q * values @ q.T
        e, v = leading_components((a + a.T) / 2, 16)
        top = np.sort(values)[::-1][:16]
        assert np.allclose(e, top, atol=1e-12 * top[0]) and np.allclose(v.T @ v, np.eye(len(e)), atol=1e-12)
        assert np.allclose(a @ v, v * e, atol=1e-12 * top[0])
    p = polar_factor(np.diag([2.0, -3.0, 1e-9]))
    assert np.allclose(p, np.diag([1, -1, 1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitening_equals_numpy(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    usable = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 64).astype(int) + 1_000_000 for r in rows
              if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    fit = np.unique(np.stack(list(usable.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    spread = fit - fit.mean(0)
    values, axes = np.linalg.eigh(spread.T @ spread / n)
    got = whitened_vectors(spark, data_dir(folder)).collect()
    assert len(got) == 16 * len(usable)
    for r in got:
        x, e = usable[r["vec_id"]], values[-r["component"]]
        value = (x - total / n) @ axes[:, -r["component"]] / np.sqrt(e)
        assert r["n"] == n and r["deviation"] == int(((n * x - total) ** 2).sum()) and r["identity_error"] < 1e-9
        assert abs(abs(r["whitened"]) - abs(value)) < 1e-7 and abs(r["explained"] * values.sum() / e - 1) < 1e-9


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id string, embedding array<float>, n int"  # n clashes with a result
    rows = [("a", [1.0, 2.0], 0), ("a", [1.0, 2.0], 0), (None, [3.0, 2.0], 0), ("c", None, 0), ("d", [], 0), ("e", [1.0], 0),
            ("f", [float("nan"), 1.0], 0), ("g", [None, 1.0], 0), ("h", [float("inf"), 1.0], 0)]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"] or "", r["n"], int(r["deviation"]), abs(round(r["whitened"][0], 9))) for r in got) == [
        ("", 2, 128**2, 1.0), ("a", 2, 128**2, 1.0), ("a", 2, 128**2, 1.0)]
    assert all(len(r["whitened"]) == 1 for r in got)  # the second entry never varies
    single = whiten(spark.createDataFrame(rows[:2], schema)).collect()
    assert [list(r["whitened"]) for r in single] == [[], []]
    assert whiten(spark.createDataFrame(rows[3:5], schema)).count() == 0
