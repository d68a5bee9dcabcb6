"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest hashes of a text's distinct shingles, in order.
Sketches of parts merge into the sketch of the whole, and two of them estimate
resemblance, containment and the number of distinct shingles. A text with at most
``k`` shingles is kept whole, so its estimates are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.tables import per_batch
from squall.llm.text_hash import U, shingles

K = 128
HASHES = 1 << 63
LAST = -(1 << 63)


def add_sketches(df: DataFrame, columns: list[str], k: int = K, words: int = 5) -> DataFrame:
    """``df`` with each text column of ``columns`` replaced by its sketch. Null and
    wordless texts have an empty sketch; a text of fewer than ``words`` words has
    one shingle, all its words. Words are compared after lower-casing A-Z."""
    fields = [(f.name, "array<long>" if f.name in columns else f.dataType.simpleString()) for f in df.schema]

    def of(batch):
        out = []
        for name, column in zip(batch.schema.names, batch.columns):
            if name in columns:
                low = [s[:k] >> U(1) for s, _ in shingles(column, words)]
                ends = np.cumsum([0] + [len(s) for s in low], dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, np.concatenate(low).view(np.int64))
            out.append(column)
        yield pa.RecordBatch.from_arrays(out, batch.schema.names)

    return df.mapInArrow(per_batch(of), ", ".join(f"`{name}` {kind}" for name, kind in fields))


def merge_sketches(df: DataFrame, by: list[str], column: str, k: int = K) -> DataFrame:
    """One sketch for each group of ``by``: that of all its texts together. Repeated
    hashes are removed first and every task passes on its ``k`` smallest, so a
    group may hold most rows."""
    hashes = df.select(*by, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))
    low = hashes.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return low.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def merged(a: Column | str, b: Column | str, k: int = K) -> Column:
    """The sketch of two texts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated share of common shingles in all shingles of both texts, 0 to 1;
    1 for two texts without words."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def shingle_count(a: Column | str, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    a = F.col(a) if isinstance(a, str) else a
    full = F.lit(float((k - 1) * HASHES)) / F.element_at(a, -1)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(full)


def containment(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, 0 to 1; null if ``a`` has none."""
    common = resemblance(a, b, k) * shingle_count(merged(a, b, k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), common / shingle_count(a, k)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document beside the next one in descending
    order of doc_id; after the last comes the first. Null texts are empty, null
    ids come last, and documents of one id follow each other by text.

    Documents are dealt once into ranges of doc_id. Each range also gets the first
    document of the range after it, so no range waits for another."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST + 1)).alias("_at"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select("_at").repartitionByRange(parts, "_at")
    tops = sorted(r[1] for r in ranged.groupBy(F.spark_partition_id()).agg(F.max("_at")).collect())
    if not tops:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))

    @F.pandas_udf("int")
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(tops), at.to_numpy()))

    # the top row of a range closes the range above it; that of the highest closes the lowest
    closed = [(top, i + 1, top) for i, top in enumerate(tops[:-1])] + [(tops[-1], 0, LAST)]
    after = spark.createDataFrame(closed, "_at long, _range int, _order long")
    own = rows.withColumns({"_range": range_of("_at"), "_order": F.col("_at"), "_after": F.lit(False)})
    closing = rows.join(F.broadcast(after), "_at").withColumn("_after", F.lit(True))
    order = Window.partitionBy("_range").orderBy(F.desc("_order"), "text")
    return own.unionByName(closing).withColumn("next_text", F.lead("text").over(order)).where(
        ~F.col("_after")).select("doc_id", "text", "next_text")


def edited_fingerprints(docs: DataFrame, k: int = K, words: int = 5) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, sketch, edited_sketch, near_edited, near_next):
    how the fingerprint of each document answers to an edit of half its text. The
    edit puts the start of the next document in place of the second half, see
    :func:`with_next_text`; ``near_next`` is the resemblance to that document."""
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    texts = with_next_text(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.col("text").alias("sketch"), edited.alias("edited_sketch"), F.col("next_text").alias("next_sketch"))
    return add_sketches(texts, ["sketch", "edited_sketch", "next_sketch"], k, words).withColumns({
        "near_edited": resemblance("sketch", "edited_sketch", k),
        "near_next": resemblance("sketch", "next_sketch", k)}).drop("next_sketch")


def written(sketch: Column | str) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, F.hex), ".")
