"""Chat transcripts rendered from each speaker's point of view.

For every participant of a conversation the dialogue is rendered with that
participant as the assistant and everybody else as a named user, so one
conversation trains a model to speak for each of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>"
PART_TURNS = 256


def perspective_views(turns: DataFrame, context_roles: tuple[str, ...] = ("system",),
                      part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, mask) for a table of turns
    (conv_id, turn, role, text; other columns are ignored).

    Every distinct role but the ``context_roles`` is a speaker. A turn renders as
    ``<|turn|>assistant``, a newline, its text and ``<|end|>`` where the speaker
    talks, ``<|turn|>user name=ROLE`` for others and ``<|turn|>system`` for
    context. ``mask`` lists the character ranges (start, end) of ``text`` to be
    learned: the speaker's own words with their end mark. Markers inside a text or
    a role are broken with a zero-width space, so neither can pose as a turn.

    Turns follow ``turn``, then role and text; a row repeated as a whole counts
    once. Rows without a conv_id are left out, a null role is the speaker
    ``unknown`` and a null text is empty. A conversation with context turns only
    has no speaker and no row. Conversations are cut into parts of ``part_turns``
    consecutive turn numbers (null ones first), each a row of its own that
    continues the part before, so one endless conversation is not one row."""
    def safe(c):
        return F.regexp_replace(c, r"<\|(turn|end)\|>", "<​|$1|>")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), safe(F.coalesce("role", F.lit("unknown"))).alias("role"),
        safe(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    context = F.col("role").isin(*context_roles)
    speakers = rows.where(~context).select("conv_id", F.col("role").alias("speaker")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long")
    parts = rows.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(t):
        own = t["role"] == F.col("speaker")
        head = F.when(own, F.lit("assistant")).when(t["role"].isin(*context_roles), t["role"]).otherwise(
            F.concat(F.lit("user name="), F.regexp_replace(t["role"], r"\s+", "_")))
        return F.struct(F.concat(F.lit(TURN_START), head, F.lit("\n")).alias("head"),
                        F.concat(t["text"], F.lit(TURN_END)).alias("body"), own.alias("own"))

    pieces = parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", F.transform("turns", piece).alias("p"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("mask"))

    def step(acc, p):
        begin = acc["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(acc["mask"], F.array(span))).otherwise(acc["mask"]).alias("mask"))

    text = F.array_join(F.transform("p", lambda p: F.concat(p["head"], p["body"])), "")
    return pieces.select("conv_id", "speaker", "part", F.size("p").alias("n_turns"), text.alias("text"),
                         F.aggregate("p", start, step)["mask"].alias("mask"))
