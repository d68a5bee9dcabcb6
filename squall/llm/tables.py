"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.sources.storage import materialize, run_dir

BROADCAST_BYTES = 32 << 20
FILTER_BITS = 1 << 27  # 16 MB
BITMAP_BITS = 1 << 15  # of one value of bitmap_construct_agg


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back: later
    steps start from the files, also when an executor was lost meanwhile."""
    return materialize(df, run_dir(df.sparkSession, f"llm/{name}"))


def fits(df: DataFrame, row_bytes: int, items: str | None = None) -> bool:
    """Whether ``df``, a stored table, is at most ``BROADCAST_BYTES`` large at ``row_bytes``
    a row, and as much again for each element of the array column ``items``."""
    units = F.count(F.lit(1)) if items is None else F.count(F.lit(1)) + F.coalesce(F.sum(F.size(items)), F.lit(0))
    return df.agg(units).first()[0] * row_bytes <= BROADCAST_BYTES


def small_side(df: DataFrame, row_bytes: int, items: str | None = None) -> DataFrame:
    """``df``, a stored table, marked for broadcast when it :func:`fits`; a larger one is
    left to a shuffled join."""
    return F.broadcast(df) if fits(df, row_bytes, items) else df


def among(ids: DataFrame, column: str) -> Column:
    """Whether ``column`` is one of its values in ``ids``: true for all of those and for
    few others. The test is a bit filter of bounded size, so it can go where ``ids`` is
    too large for, and keep rows out of a shuffle that would drop them anyway."""
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bits = ids.select((place / BITMAP_BITS).cast("long").alias("part"), (place % BITMAP_BITS).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    seen = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in bits.toLocalIterator():
        seen[part * BITMAP_BITS // 8:(part + 1) * BITMAP_BITS // 8] = np.frombuffer(found, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(seen)

    @F.pandas_udf("boolean")
    def known(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return known(place)


def per_batch(fn: Callable) -> Callable:
    """A function over Arrow batches as one over a partition's iterator."""
    def over(batches):
        for batch in batches:
            if batch.num_rows:
                yield from fn(batch)
    return over
