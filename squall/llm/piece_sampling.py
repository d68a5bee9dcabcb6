"""Sampled segmentations into SentencePiece pieces, and lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the
probability of every path into each place, backward sampling draws one path from
the end by those sums. No piece spans the start of a word, so the lattice falls
into one small lattice per word, which repeated words share. Random numbers are a
hash of the row's key and the place in its text: the same row gets the same
pieces in any run, partitioning or order."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import per_batch
from squall.llm.text_hash import U, scramble

TEXT_BYTES = 3 << 19
SLOT_BITS = 19
DECODE_ROWS = 512
WORD = re.compile(r" *[^ ]+| +")
MARK = "▁"
STEP = U(0xD1B54A32D192ED03)


@dataclass
class Pieces:
    """A vocabulary: the bytes, log-probability and id of every piece."""

    spelled: list[bytes]
    prefixes: np.ndarray    # hash of every prefix of a piece, by its leading bits or the next free slot; 0 is free
    ids: np.ndarray         # the piece that the prefix in a slot is, or -1
    logs: np.ndarray        # log-probability by id
    byte_ids: np.ndarray    # id of each byte's fallback piece


def load_pieces(path: str, ranked: bool = True) -> Pieces:
    """Reads a SentencePiece model with byte fallback. Merge models store ranks
    instead of log-probabilities; with ``ranked`` they become ones by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.vocab_size()
    spelled, logs, byte_ids, table = [b""] * n, np.zeros(n), np.full(256, -1), {}
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            spelled[i] = bytes([int(piece[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            word = piece.replace(MARK, " ")
            if " " in word.lstrip(" "):
                raise ValueError(f"piece {piece!r} spans the start of a word")
            spelled[i], table[word] = word.encode(), i
            logs[i] = -np.log1p(-model.get_score(i)) if ranked else model.get_score(i)
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary has no byte fallback")
    logs -= np.log(np.exp(logs[list(table.values())]).sum())
    known = {word[:k]: -1 for word in table for k in range(1, len(word) + 1)} | table
    prefixes, ids = np.zeros(1 << SLOT_BITS, U), np.full(1 << SLOT_BITS, -1, np.int32)
    if 2 * len(known) > len(prefixes):
        raise ValueError("the vocabulary is too large for the prefix table")
    for code, piece in zip(word_codes(list(known)), known.values()):
        slot = int(code) >> (64 - SLOT_BITS)
        while prefixes[slot]:
            slot = (slot + 1) % len(prefixes)
        prefixes[slot], ids[slot] = code, piece
    return Pieces(spelled, prefixes, ids, logs, byte_ids)


def find_prefixes(codes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The slot of each prefix hash, or -1."""
    slot = (codes >> U(64 - SLOT_BITS)).astype(np.int64)
    there = pieces.prefixes[slot]
    todo = np.flatnonzero((there != codes) & (there != 0))
    slot[(there != codes) & (there == 0)] = -1
    while len(todo):
        slot[todo] = (slot[todo] + 1) % len(pieces.prefixes)
        there = pieces.prefixes[slot[todo]]
        slot[todo[there == 0]] = -1
        todo = todo[(there != codes[todo]) & (there != 0)]
    return slot


def extend(code, points):
    return scramble((code + points.astype(U)) * STEP + U(1))


def word_codes(words: list[str]) -> np.ndarray:
    """The hash of each word, built up character by character as in a lattice."""
    code, size = np.zeros(len(words), U), np.array([len(w) for w in words])
    for i in range(size.max(initial=0)):
        on = np.flatnonzero(size > i)
        code[on] = extend(code[on], np.array([ord(words[k][i]) for k in on]))
    return code


class Lattice:
    """The filtered lattices of a list of words. Node k of a word stands before
    its k-th character; edges into the same node stand together."""

    def __init__(self, words: list[str], pieces: Pieces):
        # labels below zero index the last entry: a character spelled in bytes is less likely than any piece
        self.logs = np.append(pieces.logs, 2 * pieces.logs.min())
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.r_[0, np.cumsum(sizes + 1)]             # a word has one node more than characters
        place = np.arange(len(points)) + np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
        at, code, source, target, label = np.arange(len(points)), np.zeros(len(points), U), [], [], []
        single = np.zeros(len(points), bool)
        for size in range(1, len(points) + 1):
            code = extend(code, points[at + size - 1])
            spot = find_prefixes(code, pieces)
            known = spot >= 0
            at, code, piece = at[known], code[known], pieces.ids[spot[known]]
            hit = piece >= 0
            source.append(place[at[hit]].astype(np.int32))
            target.append(source[-1] + np.int32(size))
            label.append(piece[hit])
            if size == 1:
                single[at[hit]] = True
            more = left[at] > size
            at, code = at[more], code[more]
            if not len(at):
                break
        # a character without a piece of its own is spelled in bytes, labelled by -1 - code point
        bare = np.flatnonzero(~single)
        source.append(place[bare].astype(np.int32))
        target.append(source[-1] + np.int32(1))
        label.append(-1 - points[bare].astype(np.int32))
        source, target, label = map(np.concatenate, (source, target, label))
        order = np.argsort(target, kind="stable")
        depth = (np.arange(self.first[-1]) - np.repeat(self.first[:-1], np.diff(self.first)))[target[order]]
        by_depth = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        order, depth = order[by_depth], depth[by_depth]
        self.source, self.label = source[order], label[order]
        self._filter(target[order], np.flatnonzero(np.diff(depth, prepend=-1, append=-1)))

    def _filter(self, target: np.ndarray, cuts: np.ndarray) -> None:
        """Sums path probabilities node by node. Edges between two ``cuts`` lead
        to nodes equally far into their words, so each such run is one step."""
        weight = self.logs[np.maximum(self.label, -1)]
        start = np.flatnonzero(np.diff(target, prepend=-1))
        size = np.diff(start, append=len(target))
        total, self.run = np.zeros(self.first[-1]), np.zeros(len(target))
        self.edge = np.zeros(self.first[-1], np.int32)          # first edge into a node
        self.edge[target[start]] = start
        for a, b, i, j in zip(cuts, cuts[1:], (at := np.searchsorted(start, cuts)), at[1:]):
            path = total[self.source[a:b]] + weight[a:b]
            top = np.maximum.reduceat(path, start[i:j] - a)
            part = np.exp(path - np.repeat(top, size[i:j]))
            whole = np.add.reduceat(part, start[i:j] - a)
            total[target[start[i:j]]] = top + np.log(whole)
            self.run[a:b] = part / np.repeat(whole, size[i:j])
        # the shares of the edges into a node, added up
        sums = np.cumsum(self.run)
        self.run = sums - np.repeat(sums[start] - self.run[start], size)
        self.run[start + size - 1] = 1.0

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(labels in text order, number of labels per word) for the given word
        numbers; ``keys`` seed each one's draws."""
        node, stop = self.first[words + 1] - 1, self.first[words]
        who, drawn, steps = np.arange(len(words)), [], np.zeros(len(words), np.int64)
        while len(who):
            u = (scramble(keys[who] + scramble(np.array([len(drawn) + 1], U))) >> U(11)).astype(float) * 2.0 ** -53
            edge = self.edge[node]
            over = np.flatnonzero(self.run[edge] <= u)
            while len(over):
                edge[over] += 1
                over = over[self.run[edge[over]] <= u[over]]
            drawn.append((who, self.label[edge]))
            steps[who] += 1
            node = self.source[edge]
            on = node > stop[who]
            who, node = who[on], node[on]
        end, labels = np.cumsum(steps), np.zeros(steps.sum(), np.int32)
        for step, (who, label) in enumerate(drawn):
            labels[end[who] - 1 - step] = label
        return labels, steps


def spell_bytes(labels: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Labels with every character that has no piece replaced by its bytes' pieces,
    and how many ids each label became."""
    bare = np.flatnonzero(labels < 0)
    size = np.ones(len(labels), np.int64)
    spelled = [chr(-1 - int(x)).encode() for x in labels[bare]]
    size[bare] = [len(s) for s in spelled]
    ids = np.repeat(labels, size)
    if len(bare):
        ids[ids < 0] = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, size


class Numbered(dict):
    """Numbers its keys in the order of their first look-up."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def encode_texts(keys: np.ndarray, texts: list[str], pieces: Pieces, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled ids of all texts in a row and where each text's begin and end;
    ``keys`` are the rows' 64-bit keys."""
    index = Numbered()
    words, counts = [], []
    for text in texts:
        # as in SentencePiece, a text starts with one extra space, which decoding drops
        found = WORD.findall(" " + text) if text else []
        words.extend(map(index.__getitem__, found))
        counts.append(len(found))
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    counts = np.array(counts)
    end = np.cumsum(counts)
    place = np.arange(len(words)) - np.repeat(end - counts, counts)
    row = scramble(keys.astype(U) + scramble(np.array([seed], U)))
    labels, steps = Lattice(list(index), pieces).sample(
        np.array(words), scramble(np.repeat(row, counts) + place.astype(U)))
    ids, size = spell_bytes(labels, pieces)
    return ids.astype(np.int32, copy=False), np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(steps)][np.r_[0, end]]]


def encode_sampled(docs: DataFrame, pieces: Pieces, seed: int = 17) -> DataFrame:
    """(doc_id, piece_ids, lossless) for every row of ``docs`` (doc_id, text; other
    columns are ignored); ``lossless`` says that the ids were decoded again and
    gave the same text. A null or empty text has no pieces. Rows with equal doc_id and
    text get equal pieces; a null doc_id counts as 0."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # bounded by the vocabulary

    def of(batch):
        keys = batch.column(0).fill_null(0).to_numpy().view(U)
        at, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
        while at < len(keys):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + TEXT_BYTES, "right")))
            texts = [t or "" for t in batch.column(1).slice(at, end - at).to_pylist()]
            ids, ends = encode_texts(keys[at:end], texts, shared.value, seed)
            same = pc.equal(spell(ids, ends, shared.value.spelled), pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, end - at), pa.ListArray.from_arrays(ends.astype(np.int32), ids), same],
                ["doc_id", "piece_ids", "lossless"])
            at = end

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch(of), "doc_id long, piece_ids array<int>, lossless boolean")


def spell(ids: np.ndarray, ends: np.ndarray, spelled: list[bytes]) -> pa.StringArray:
    """The texts of consecutive id runs, without the space that each starts with."""
    size = np.array([len(s) for s in spelled])
    place = np.cumsum(size) - size
    size, place = size[ids], place[ids]
    begins = ends[:-1][np.diff(ends) > 0]
    size[begins] -= 1
    place[begins] += 1
    done = np.r_[0, np.cumsum(size)]
    data = np.frombuffer(b"".join(spelled), np.uint8)[np.repeat(place - done[:-1], size) + np.arange(done[-1])]
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(done[ends].astype(np.int32)), pa.py_buffer(data))


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with a column ``text``: the exact text that was encoded (a
    null text comes back empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces.spelled)

    def of(batch):
        at = batch.schema.names.index("piece_ids")
        for low in range(0, batch.num_rows, DECODE_ROWS):
            part = batch.slice(low, DECODE_ROWS)
            ends = np.r_[0, np.cumsum(part.column(at).value_lengths().to_numpy())]
            text = spell(part.column(at).flatten().to_numpy(), ends, shared.value)
            yield pa.RecordBatch.from_arrays([*part.columns, text], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(per_batch(of), f"{fields}, text string")
