"""Document operators against brute-force versions, on the stored tables and on
small rows made up for the tests: nulls, empty and long texts, ties, repeats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from squall.llm import tables as corpus_tables
from squall.llm.components import connected_components
from squall.llm.mixing import mix_sources, mixing_weights
from squall.llm.near_duplicates import near_duplicates
from squall.llm.quality import quality_rules
from squall.llm.repeated_text import remove_repeats
from squall.llm.tables import among
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_shingles int"  # one name clashes with a result


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up rows: every tenth word of a base text replaced, texts that share half, and empty ones."""
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    half = " ".join(base.split()[:150]) + " " + prose(2, 150)
    texts = [None, "", "  \n\t", "one", "One", "two words", base, base.upper(), " ".join(near), half, prose(3, 50_000),
             prose(3, 50_000), prose(4, 30) * 40, "é" * 500, "é" * 500 + "x", prose(5, 400)]
    return [(i, t, "en" if i % 2 else None, None, 1) for i, t in enumerate(texts)]


def shingle_set(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def groups_by_hand(texts: dict[int, str | None], k: int) -> dict[int, int]:
    sets, holders, root = {i: shingle_set(t, k) for i, t in texts.items()}, {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: find(i) for i in texts}


def tables(spark):
    made = spark.createDataFrame(odd_rows(), SCHEMA)
    return [made, *[spark.read.parquet(f"{data_dir(d)}/documents.parquet") for d in ("sf0.01", "odd")]]


def test_near_duplicates_match_brute_force(spark):
    for docs in tables(spark):
        texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
        want = groups_by_hand(texts, 4)
        got = near_duplicates(docs, words=4).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == want and len(got) == len(want)
        assert len(set(want.values())) < len(want)
        assert all(r["n_shingles"] == len(shingle_set(texts[r["doc_id"]], 4)) for r in got)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("squall.llm.near_duplicates.TILE_ROWS", 8)
    base = prose(7, 120).split()
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i:]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, words=4).collect()} == {0}


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("squall.llm.repeated_text.PIECE", 2000)  # so that long texts are read in pieces
    for docs in tables(spark):
        texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.select("doc_id", "text").collect()}
        seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
        got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
        assert got.keys() == texts.keys() and any(r["n_removed"] for r in got.values())
        for i, t in texts.items():
            gone, end = bytearray(len(t)), 0
            for s in range(len(t) - 199):
                if seen[t[s:s + 200]] > 1:
                    gone[max(s, end):s + 200] = b"\1" * (s + 200 - max(s, end))
                    end = s + 200
            kept = bytes(b for b, g in zip(t, gone) if not g)
            spans = len(re.findall(b"\1+", bytes(gone)))
            assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(t), sum(gone), spans)
            assert got[i]["kept_text"] == kept and got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_quality_statistics_match_brute_force(spark):
    for docs in tables(spark):
        got = {r["doc_id"]: r for r in quality_rules(docs).collect()}
        rows = docs.select("doc_id", "text").collect()
        assert len(got) == len(rows)
        for i, text in rows:
            words, text = WORD.findall(text or ""), text or ""
            windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
            n = Counter(windows)
            repeated = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(8)}
            lines = [x for x in text.split("\n") if WORD.search(x)]
            r = got[i]
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
                len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
            assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
            assert not (r["base_failed"] and r["kept"])


def test_quality_rules_agree_with_labels(spark):
    folder = data_dir("sf0.1")
    got = quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.998 and sum(bad) / len(bad) < 0.05


@pytest.mark.parametrize("n", [100, 700])
def test_small_sources_are_judged_too(spark, n):
    rows = [(i, prose(i, 120), "en", "web" if i < n - 60 else f"small{i % 4}") for i in range(n)]
    rows[n - 1] = (n - 1, " ".join(f"|{w}|#" for w in prose(0, 120).split()), "xx", "small")  # made-up junk
    got = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == n and not got[n - 1] and sum(got.values()) == n - 1


def test_id_filter_keeps_every_member(spark):
    rows = spark.range(3000)
    members = rows.where("id % 7 = 0")
    found = {r["id"] for r in rows.where(among(members, "id")).collect()}
    assert found >= set(range(0, 3000, 7)) and len(found) < 500
    assert rows.where(among(members.limit(0), "id")).count() == 0


def test_repeats_are_removed_alike_without_broadcasts(spark, monkeypatch):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    want = sorted(map(tuple, remove_repeats(docs).collect()))
    monkeypatch.setattr(corpus_tables, "BROADCAST_BYTES", -1)
    assert sorted(map(tuple, remove_repeats(docs).collect())) == want


@pytest.mark.parametrize("entropy,repeats", [(0.98, 2.0), (0.9, 50.0), (0.0, 4.0)])
def test_mixing_weights_meet_their_targets(entropy, repeats):
    import numpy as np

    tokens = np.array([5000.0, 900, 300, 50, 50])
    w, exponent = mixing_weights(tokens, entropy, repeats)
    share = tokens / tokens.sum()
    ratio = w / share
    assert abs(w.sum() - 1) < 1e-9 and 0 <= exponent <= 1 and ratio.max() / ratio.min() <= repeats + 1e-6
    if repeats == 50.0:
        assert abs(-(w * np.log(w)).sum() / np.log(5) - entropy) < 1e-6


def test_mix_reads_every_document_and_keeps_weights(spark):
    rows = [(i, prose(i, 20), "big" if i % 10 else f"small{i % 3}") for i in range(3000)] + [(3000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, ["doc_id", "source"], block_tokens=10_000).collect()
    read = Counter(r["doc_id"] for r in mix)
    assert len(read) == 3001 and max(read.values()) == 2 and read == Counter(
        r["doc_id"] for r in mix_sources(docs.repartition(7), ["doc_id", "source"], block_tokens=10_000).collect())
    blocks = Counter((r["block"], r["source"] == "big") for r in mix)
    shares = [blocks[b, True] / (blocks[b, True] + blocks[b, False]) for b in {b for b, _ in blocks}]
    assert len(shares) > 3 and max(shares) - min(shares) < 0.02


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0 and remove_repeats(docs).count() == 0
    assert quality_rules(docs).count() == 0 and mix_sources(docs, ["doc_id"]).count() == 0
