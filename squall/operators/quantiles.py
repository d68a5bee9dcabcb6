"""Exact quantiles of continuous measures without gathering a group's values.

A first pass sketches each group and brackets every wanted quantile between two of
its values. A second pass counts what lies below a bracket and sorts only what lies
inside it, a few thousandths of the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 2000  # the sketch errs by at most 1 / ACCURACY of a group's rows
MARGIN = 5 / ACCURACY


def exact_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """(by..., quantiles): for each group with non-null values its quantiles at
    ``shares``, in that order, linearly interpolated between neighbouring values.
    Groups are told apart by non-null ``by`` columns."""
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    low, high = [max(p - MARGIN, 0.0) for p in shares], [min(p + MARGIN, 1.0) for p in shares]
    sketch = values.groupBy(*by).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", low, ACCURACY).alias("_low"), F.percentile_approx("_v", high, ACCURACY).alias("_high"))
    # in a small group the next value may lie outside such a bracket, so it is sorted whole
    small = F.col("_n") <= 2 * ACCURACY
    spans = sketch.select(*by, "_n", "_min", "_max", F.posexplode(F.arrays_zip("_low", "_high")).alias("_k", "_b"), F.array(
        *[F.lit(float(p)) for p in shares]).alias("_p")).select(
        *by, "_k", (F.get("_p", F.col("_k")) * (F.col("_n") - 1)).alias("_at"),
        F.when(small, F.col("_min")).otherwise(F.col("_b._low")).alias("_low"),
        F.when(small, F.col("_max")).otherwise(F.col("_b._high")).alias("_high"))
    near = values.join(spans, by).where(F.col("_v") <= F.col("_high"))
    # all that lies below a bracket is one row without a value
    inside = F.when(F.col("_v") >= F.col("_low"), F.col("_v"))
    counts = near.groupBy(*by, "_k", "_at", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*by, "_k").orderBy(F.asc_nulls_first("_v")))

    def ranked(rank):
        return F.max(F.when((F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto")), F.col("_v")))
    below, above = F.floor("_at"), F.ceil("_at")
    found = counts.withColumn("_upto", upto).groupBy(*by, "_k", "_at").agg(
        ranked(below).alias("_a"), ranked(above).alias("_z"))
    between = F.when(below == above, F.col("_a")).otherwise(
        (above - F.col("_at")) * F.col("_a") + (F.col("_at") - below) * F.col("_z"))
    return found.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_k", between.alias("q")))).alias("_q")).select(
        *by, F.transform("_q", lambda r: r["q"]).alias("quantiles"))
