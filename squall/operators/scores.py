"""Skill of predicted against observed storm types: confusion matrix,
accuracy, Heidke skill score and Gerrity score.

Scores are computed from the cell counts, a table of at most K x K rows per
group, so every step after the first aggregate is small. ``by`` scores many
runs (such as repeats and model sizes) in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import constants as K

KEY = ["station_id", "date"]


def prediction_pairs(labelled: DataFrame, predictions: DataFrame) -> DataFrame:
    """(station_id, date, observed, predicted) for labelled events with a
    prediction."""
    return labelled.select(*KEY, F.col("storm_type").alias("observed")).join(
        predictions.select(*KEY, F.col("storm_type").alias("predicted")), KEY, "inner")


def _grid(spark: SparkSession, classes: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, o, j + 1, p) for i, o in enumerate(classes) for j, p in enumerate(classes)],
        "obs_ordinal int, observed string, pred_ordinal int, predicted string")


def confusion_matrix(pairs: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Observed by predicted counts over the fixed classes, zero cells kept."""
    classes = K.STORM_CLASSES if classes is None else classes
    cells = pairs.groupBy("observed", "predicted").agg(F.count(F.lit(1)).alias("events"))
    return (_grid(pairs.sparkSession, classes).join(cells, ["observed", "predicted"], "left")
            .fillna(0, ["events"])
            .select("obs_ordinal", "observed", "pred_ordinal", "predicted",
                    F.col("events").cast("bigint").alias("events"))
            .orderBy("obs_ordinal", "pred_ordinal"))


def misclassified_events(pairs: DataFrame, observed: list[str] | None = None,
                         predicted: list[str] | None = None) -> DataFrame:
    """Keys of events in chosen confusion cells; by default convective events
    predicted as synoptic storms."""
    observed = K.CONVECTIVE_CLASSES if observed is None else observed
    predicted = ["Synoptic storm"] if predicted is None else predicted
    return pairs.filter(F.col("observed").isin(*observed) & F.col("predicted").isin(*predicted)
                        ).select(*KEY, "observed", "predicted")


def _gerrity(cells: DataFrame, by: list[str], classes: list[str]) -> DataFrame:
    """Gerrity score per group from cell counts over ``classes`` (pairs with
    any other class are left out). NULL when the first or last class is
    never observed."""
    k = len(classes)
    spark = cells.sparkSession
    ords = spark.createDataFrame([(c, i + 1) for i, c in enumerate(classes)], "cls string, ord int")
    c = (cells.join(F.broadcast(ords.withColumnsRenamed({"cls": "observed", "ord": "i"})), "observed")
         .join(F.broadcast(ords.withColumnsRenamed({"cls": "predicted", "ord": "j"})), "predicted"))
    # observed share of each class r, cumulative, and a_r = (1 - c_r) / c_r
    obs = c.groupBy(*by, "i").agg(F.sum("events").alias("n_i"))
    full = (obs.select(*by).distinct().withColumn(
        "i", F.explode(F.sequence(F.lit(1), F.lit(k)))))
    obs = full.join(obs, [*by, "i"], "left").fillna(0, ["n_i"])
    g = Window.partitionBy(*by)
    gi = g.orderBy("i")
    obs = obs.withColumns({
        "total": F.sum("n_i").over(g),
        "cum": F.sum("n_i").over(gi.rowsBetween(Window.unboundedPreceding, 0)),
    }).withColumn("c", F.try_divide(F.col("cum"), F.col("total")))
    # a class never observed below the first gives c = 0 and an undefined a;
    # such groups score NULL below, so the division is allowed to yield NULL.
    obs = obs.withColumn("a", F.when(F.col("i") < k, F.try_divide(1 - F.col("c"), F.col("c"))))
    obs = obs.withColumns({
        # sum of 1/a_r for r < i, and sum of a_r for i <= r < K
        "inv_before": F.coalesce(F.sum(F.try_divide(F.lit(1.0), F.col("a"))).over(
            gi.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "a_from": F.coalesce(F.sum("a").over(gi.rowsBetween(0, Window.unboundedFollowing)),
                             F.lit(0.0)),
        "first_seen": F.first(F.col("n_i") > 0).over(gi.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)),
        "last_seen": F.last(F.col("n_i") > 0).over(gi.rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing)),
    })
    lo = obs.select(*by, F.col("i").alias("lo"), "inv_before", "total", "first_seen", "last_seen")
    hi = obs.select(*by, F.col("i").alias("hi"), "a_from")
    cc = c.withColumns({"lo": F.least("i", "j"), "hi": F.greatest("i", "j")})
    cc = cc.join(lo, [*by, "lo"]).join(hi, [*by, "hi"])
    s = (F.col("inv_before") - (F.col("hi") - F.col("lo")) + F.col("a_from")) / (k - 1)
    out = cc.groupBy(*by).agg(
        F.sum(F.try_divide(F.col("events") * s, F.col("total"))).alias("gerrity"),
        F.first(F.col("first_seen") & F.col("last_seen")).alias("_ok"))
    return out.select(*by, F.when(F.col("_ok"), F.col("gerrity")).alias("gerrity"))


def merge_classes(pairs: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pairs with classes renamed by ``mapping`` on both sides (classes not in
    it keep their names), to score with some classes merged: for example
    ``{"Spike": "Front down"}`` scores the two as one category."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return pairs.withColumns({c: F.coalesce(F.try_element_at(m, F.col(c)), F.col(c))
                              for c in ("observed", "predicted")})


def skill_scores(pairs: DataFrame, by: list[str] | None = None,
                 classes: list[str] | None = None,
                 gerrity_classes: list[str] | None = None) -> DataFrame:
    """n, accuracy (share correct), Heidke skill score and Gerrity score per
    group of pairs. Every class is its own category; apply
    :func:`merge_classes` first to score merged categories."""
    grouped = bool(by)
    if not grouped:  # everything is one group: one "_all" key of 0
        pairs, by = pairs.withColumn("_all", F.lit(0)), ["_all"]
    classes = K.STORM_CLASSES if classes is None else classes
    gerrity_classes = classes[:-1] if gerrity_classes is None else gerrity_classes
    cells = pairs.groupBy(*by, "observed", "predicted").agg(F.count(F.lit(1)).alias("events"))
    tot = cells.groupBy(*by).agg(
        F.sum("events").alias("n"),
        F.sum(F.when(F.col("observed") == F.col("predicted"), F.col("events")).otherwise(0)).alias("hit"))
    po = cells.groupBy(*by, F.col("observed").alias("cls")).agg(F.sum("events").alias("no"))
    pp = cells.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("events").alias("np"))
    e = po.join(pp, [*by, "cls"], "inner").groupBy(*by).agg(
        F.sum(F.col("no") * F.col("np")).alias("_e"))
    j = tot.join(e, by, "left")
    n = F.col("n").cast("double")
    pc = F.col("hit") / n
    ee = F.coalesce(F.col("_e"), F.lit(0)) / (n * n)
    j = j.select(*by, F.col("n").cast("bigint").alias("n"), pc.alias("accuracy"),
                 F.when(ee != 1, (pc - ee) / (1 - ee)).alias("heidke"))
    g = _gerrity(cells.filter(F.col("observed").isin(*gerrity_classes)
                              & F.col("predicted").isin(*gerrity_classes)), by, gerrity_classes)
    out = j.join(g, by, "left")
    if grouped:
        return out
    # without groups there is one row, also when there are no pairs
    one = pairs.sparkSession.range(1).select(F.lit(0).alias("_all"))
    return one.join(out, "_all", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint"))).drop("_all")


def with_bands(summary: DataFrame, metrics: tuple[str, ...] = ("accuracy", "heidke", "gerrity")
               ) -> DataFrame:
    """Adds mean-minus and mean-plus one standard deviation for each metric
    of a sweep summary (columns ``<metric>_mean`` and ``<metric>_std``), the
    bands drawn around the mean skill of each model size."""
    return summary.withColumns({
        **{f"{m}_lo": F.col(f"{m}_mean") - F.col(f"{m}_std") for m in metrics},
        **{f"{m}_hi": F.col(f"{m}_mean") + F.col(f"{m}_std") for m in metrics},
    })
