"""The corpus pipeline over small tables that the test builds: what each stage must
drop, keep or rewrite. All texts and addresses are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as P
from squall.llm.piece_sampling import load_pieces
from squall.llm.queries import piece_model
from tests.conftest import data_dir

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "jo", "ki") for b in ("n", "rt", "lo", "mes", "vand", "s", "tira")]


def _text(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def _documents(spark):
    """The columns of the corpus from doc_id, text, lang and source; others are filled."""
    like = {"doc_id": 0, "text": 1, "lang": 2, "source": 3}
    rows = [(i, _text(i), "en", "hot" if i % 3 else "rare") for i in range(60)]
    rows += [(100, _text(1), "en", "hot"), (101, _text(2) + " end", None, None),  # an exact and a near copy
             (102, None, "en", "hot"), (103, "", "en", None), (104, "too short", "en", "hot"),
             (105, "same eight words stand here again and again " * 20, "en", "hot"),
             (106, _text(106) + " write to ann@mail.example now", "en", "rare"), (107, _text(107, 30_000), "en", "hot")]
    schema = P.read_table(spark, data_dir("sf0.001"), "documents").schema
    return spark.createDataFrame([tuple(r[like[f.name]] if f.name in like else None for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="squall-pipeline-")
    _documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_take_effect_in_turn(spark, folder):
    docs = P.read_table(spark, folder, "documents")
    columns, seen = docs.columns, {}
    for name, stage in P.STAGES:
        docs = P.stored(stage(spark, docs, folder), "test")
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
        assert name == "pieces" or docs.columns == columns
    clean = set(range(60))
    judged = set(seen["quality rules"])
    assert clean | {100, 101, 106, 107} == judged
    assert judged - set(seen["near duplicates"]) == {100, 101}
    texts = {i: r["text"] for i, r in seen["personal data"].items()}
    assert set(texts) == judged - {100, 101} and "ann@" not in texts[106] and texts[106].startswith(_text(106))
    assert all(texts[i] == _text(i) for i in clean) and texts[107] == _text(107, 30_000)
    assert set(seen["source mix"]) == set(texts)
    pieces = load_pieces(piece_model())
    for i, r in seen["pieces"].items():
        assert b"".join(pieces.spelled[p] for p in r["piece_ids"]).decode().strip() == texts[i]


def test_no_documents_give_no_pieces(spark):
    path = tempfile.mkdtemp(prefix="squall-pipeline-")
    _documents(spark).limit(0).write.parquet(f"{path}/documents.parquet")
    assert P.run(spark, path).count() == 0
