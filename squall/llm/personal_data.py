"""Personal data in texts: fixed patterns plus candidates judged by boosted trees.

Generators propose overlapping spans around every digit and at-sign with high
recall. Boosted trees judge them by format and context, and a threshold per kind,
calibrated on held-out candidates, selects what is added to the spans that the
fixed patterns find. There are no hand-labelled spans: candidates confirmed by a
pattern, a checksum or an explicit label in the text (``password=``, ``tel:``)
teach the trees what such data look like, and international phone numbers also
teach their national forms. What a label such as ``tel:`` names is always added."""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.boosting import BoostedTrees, fit_boosted_trees
from squall.llm.tables import per_batch

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

HOT = re.compile(r"[0-9@]+")
TOKEN_END = re.compile(r"\S*")
NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])*")
EDGES = "\"'()[]{}<>,;:.!?“”‘’«»"
LABEL = re.compile(r"(pass(?:word|wd)?|pwd|token|secret|key|auth|tel|phone|mobile|fax|call|card|visa|iban|account|mail|contact|ip|host|server)"
                   r"\W{0,4}$", re.I)
SECRET_LABEL = re.compile(r"(?:(?<![^\W_])pass|passw(?:or)?d|pwd|token|secret|api[_-]?key|access[_-]?key|auth)"
                          r"[\"']?\s?(?:=>|:=|[=:])\s?[\"']?$", re.I)
# Labels that also begin a clause of prose
PROSE_LABEL = re.compile(r"(?:secret|token|auth):\s$", re.I)
ASSIGNED = re.compile(r"(?:=>|:=|[=:](?![=:]))\s?")
# A value in quotes, or up to a space or the next assignment.
VALUE = re.compile(r"\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?((?:(?![&,;][\"']?\w+[\"']?[=:])[^\s\"'])+)")
CLOSING = ",;.:)]}"
# Labels right before an e-mail, card or phone, and how many digits such numbers have.
VALUE_LABEL = {0: re.compile(r"(?<![^\W_])(?:e-?mail|mail|mailto)(?: address)?\s?[:=]\s?[\"'<]?$", re.I),
               2: re.compile(r"(?<![^\W_])(?:card|visa|mastercard|amex)(?: (?:no|nr|number))?\s?[.:=]{1,2}\s?$", re.I),
               3: re.compile(r"(?<![^\W_])(?:tel|tele(?:ph|f)one?|phone|mobile|cell|fax)(?: (?:no|nr|number))?\s?[.:=]{1,2}\s?$", re.I)}
DIGITS = {2: (12, 19), 3: (7, 15)}
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]+(?=[(0-9])")
NATIONAL = re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?[0-9]{3,4}|[0-9]{3}[ .-][0-9]{3})[ .-]?[0-9]{4}(?![0-9])")
ACCESS_KEY = re.compile(r"(?<![0-9A-Za-z])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])")
CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, leftmost and without
    overlap within a kind, in order. An e-mail is found from its at-sign, which
    is the same as searching from the left and stays linear on long runs."""
    spans, done = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            # an at-sign ends the run of characters that may stand before this one
            low = max(done, text.rfind("@", done, m.start()) + 1)
            start = low + len(text[low:m.start()].rstrip(LOCAL))
            if start < m.start():
                spans.append((start, 0, m.end()))
                done = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m.group())) <= 19 and passes_luhn(d):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits_of(m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def named_secrets(text: str) -> set[tuple[int, int, int]]:
    """Access keys, and every value after a label such as ``password=``, of any length."""
    found, done = {(m.start(), 4, m.end()) for m in ACCESS_KEY.finditer(text)}, 0
    while m := ASSIGNED.search(text, done):
        done = m.end()
        if SECRET_LABEL.search(text[max(0, done - CONTEXT):done]) and (value := VALUE.match(text, done)):
            start, end = value.span(value.lastindex)
            done = value.end()
            end = start + len(text[start:end].rstrip(CLOSING)) if value.lastindex == 3 else end
            if start < end:
                found.add((start, 4, end))
    return found


def candidates(text: str) -> set[tuple[int, int, int]]:
    """Overlapping (start, kind number, end) proposals: every token with a digit or
    an at-sign as an e-mail or secret, the part after its last equals sign or
    colon too, every value that a label names a secret, every run of grouped digits as a
    number of each kind, and a usual national phone number also where more digits follow it."""
    found, done = named_secrets(text), 0
    secret_starts = {start for start, _, _ in found}
    for m in HOT.finditer(text):
        if m.start() < done:
            continue
        start = max(text.rfind(c, done, m.start()) for c in " \n\t")
        start = max(start + 1, done)
        done = end = TOKEN_END.match(text, m.start()).end()
        for low in {start, max(text.rfind("=", start, end), text.rfind(":", start, end)) + 1 or start}:
            part = text[low:end]
            a = low + len(part) - len(part.lstrip(EDGES))
            b = a + len(part.strip(EDGES))
            if "@" in text[a:b]:
                found.add((a, 0, b))
            elif b - a >= 12 and a not in secret_starts:
                found.add((a, 4, b))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            found.update((m.start(), kind, m.end()) for kind in (1, 2, 3))
    found.update((m.start(), 3, m.end()) for m in NATIONAL.finditer(text))
    return found


def features(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format of the span and what stands around it."""
    start, kind, end = span
    s, n = text[start:end], end - start
    digits = digits_of(s)
    letters = sum(c.isalpha() for c in s)
    upper = sum(c.isupper() for c in s)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(s, s[1:256]))
    label = LABEL.search(text[max(0, start - CONTEXT):start])
    before, after = text[start - 1:start], text[end:end + 1]
    return [kind, n, len(digits), len(digits) / n, upper / n, letters / n, turns / n, len(set(s[:256])) / min(n, 256),
            s.count("."), s.count("@"), s.count(" ") + s.count("-"), s[:1] == "+",
            bool(label), len(label.group(1)) if label else 0, before in "=\"':", after in "\"'",
            all(c in "0123456789abcdef" for c in s.lower()), kind == 2 and passes_luhn(digits)]


def is_labelled(text: str, span: tuple[int, int, int]) -> bool:
    """Whether the text itself names the span an e-mail, card, phone or secret, or
    it has the format of an access key. A plain word may follow ``secret:`` in prose, as
    in "the secret: everyone knew", and is left to the trees."""
    start, kind, end = span
    if kind == 4:
        if text[start:end].isalpha() and PROSE_LABEL.search(text[max(0, start - CONTEXT):start]):
            return False
        return bool(ACCESS_KEY.fullmatch(text[start:end]) or SECRET_LABEL.search(text[max(0, start - CONTEXT):start]))
    if kind not in VALUE_LABEL or not VALUE_LABEL[kind].search(text[max(0, start - CONTEXT):start]):
        return False
    if kind == 0:
        return "@" in text[start + 1:end - 1]
    low, high = DIGITS[kind]
    return low <= len(digits_of(text[start:end])) <= high


def phone_shape(phone: str) -> int:
    """A number for how the digits are grouped; 0 for short or ungrouped ones,
    which could be anything."""
    return zlib.crc32(re.sub("[0-9]", "9", phone).encode()) if len(digits_of(phone)) >= 9 and not phone.isdigit() else 0


def national_forms(phone: str) -> list[str]:
    """How a phone number is written within its country, with and without a leading zero."""
    rest = COUNTRY_CODE.sub("", phone, count=1)
    return [f for f in (rest, "0" + rest) if f[0] != "+" and f[:2] not in ("0+", "0(", "00") and phone_shape(f)]


def training_rows(text: str) -> list[list[float]]:
    """The features of every candidate, whether it is confirmed, and its shape if
    it may be a phone. Confirmed phones count again in national form and without
    their label, so that the trees do not learn the plus and the label alone."""
    known, rows = set(pattern_spans(text)), []
    for c in sorted(candidates(text)):
        start, kind, end = c
        confirmed, number = is_confirmed(text, c, known), text[start:end]
        rows.append([*features(text, c), confirmed, phone_shape(number) if kind == 3 else 0])
        for form in national_forms(number) if kind == 3 and confirmed else ():
            rows += [[*features(f" {form} ", (1, k, 1 + len(form))), k == 3, phone_shape(form) if k == 3 else 0] for k in (1, 2, 3)]
    return [[float(x) for x in row] for row in rows]


def is_confirmed(text: str, span: tuple[int, int, int], known: set[tuple[int, int, int]]) -> bool:
    return span in known or is_labelled(text, span)


def fit_detector(docs: DataFrame, sample_docs: int = 20_000, sample_spans: int = 60_000,
                 precision: float = 0.995) -> tuple[BoostedTrees, np.ndarray] | None:
    """(trees, threshold per kind) from ``sample_docs`` documents and ``sample_spans`` of
    their candidates, both the first by a hash of their key, so the draw does not depend
    on how the rows are stored. A quarter is held
    out; a kind's threshold is the lowest at which ``precision`` of the held-out
    candidates above it are confirmed. Unconfirmed numbers grouped like a confirmed
    phone may be phones too and teach nothing. None without any confirmed candidate."""
    draw = F.xxhash64("doc_id", F.lit(7))
    last = docs.select(draw.alias("draw")).orderBy("draw").limit(sample_docs).agg(F.max("draw")).first()[0]
    if last is None:
        return None
    drawn = docs.where(draw <= last)

    def of(batch):
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            rows = training_rows(text)
            yield pa.RecordBatch.from_arrays([pa.array([doc] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int64()),
                                              pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "at", "row"])

    rows = drawn.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_batch(of), "doc_id long, at long, row array<double>")
    chosen = rows.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "row").limit(sample_spans)
    table = np.array([r["row"] for r in chosen.collect()])
    if not len(table) or not table[:, -2].any():
        return None
    shape, confirmed = table[:, -1], table[:, -2] > 0
    table = table[confirmed | (shape == 0) | ~np.isin(shape, shape[confirmed])][:, :-1]
    table = table[np.random.default_rng(3).permutation(len(table))]
    held, used = np.split(table, [len(table) // 4])
    trees = fit_boosted_trees(used[:, :-1], used[:, -1])
    sure, limits = trees.probability(held[:, :-1]), np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        mine = held[:, 0] == kind
        order = np.argsort(-sure[mine])
        right = np.cumsum(held[mine, -1][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            limits[kind] = max(sure[mine][order][good[-1]], 0.5)
    return trees, limits


def added_spans(text: str, base: list[tuple[int, int, int]], detector) -> list[tuple[int, int, int]]:
    """The candidates that a label names and then those that the trees select,
    surest first, where no span stands yet."""
    proposals = sorted(candidates(text))
    if not proposals:
        return []
    trees, limits = detector or (None, np.ones(len(KINDS)))
    sure = trees.probability(np.array([features(text, c) for c in proposals], float)) if trees else np.zeros(len(proposals))
    sure[[is_labelled(text, c) for c in proposals]] = np.inf
    taken, chosen = [], []  # what is taken never overlaps, so the last range before an end tells
    for a, _, b in sorted(base):
        if taken and a < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(b, taken[-1][1]))
        else:
            taken.append((a, b))
    for i in np.argsort(-sure, kind="stable"):
        a, kind, b = proposals[i]
        if sure[i] >= limits[kind]:
            at = bisect_left(taken, (b,))
            if not at or taken[at - 1][1] <= a:
                taken.insert(at, (a, b))
                chosen.append(proposals[i])
    return chosen


def find_personal_data(docs: DataFrame, **fit) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text; other columns
    are ignored): lists of (kind, start, end) in code points, end exclusive, by
    start and then kind. ``base`` holds the fixed patterns, ``spans`` also the
    selected candidates, which overlap neither those nor each other. A null or
    empty text has none. ``fit`` goes to :func:`fit_detector`."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    detector = fit_detector(docs, **fit)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def of(batch):
        base, spans = [], []
        for text in batch.column(1).to_pylist():
            known = pattern_spans(text or "")
            every = sorted([*known, *added_spans(text or "", known, detector)])
            for out, found in ((base, known), (spans, every)):
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(spans, kind)],
                                         ["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.mapInArrow(per_batch(of), f"doc_id long, base {span}, spans {span}")


def redact(docs: DataFrame, **fit) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind,
    as in ``<email>``; overlapping spans become one, named after the first. All
    other columns and all rows stay, and a null text stays null."""
    detector = fit_detector(docs.select(F.col("doc_id"), F.col("text").cast("string")), **fit)
    at = docs.columns.index("text")

    def clean(text):
        known = pattern_spans(text)
        out, done = [], 0
        for a, kind, b in sorted([*known, *added_spans(text, known, detector)]):
            if a >= done:
                out += [text[done:a], f"<{KINDS[kind]}>"]
            done = max(done, b)
        return "".join([*out, text[done:]])

    def of(batch):
        texts = pa.array([t and clean(t) for t in batch.column(at).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(per_batch(of), docs.schema)
