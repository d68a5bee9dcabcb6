"""Storm climatology: counts, rates and shares of storm types per station,
classified peaks with storm group and season, quantiles and histograms.

Class tables are any DataFrame of (station_id, date, storm_type): hand labels
or predictions. Fixed class and bin lists are small literal tables joined by
key, so reports include empty classes and bins without any cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.functions import constants as K
from squall.operators.quantiles import exact_quantiles

KEY = ["station_id", "date"]


def class_table(spark: SparkSession, classes: list[str] | None = None) -> DataFrame:
    """(ordinal, storm_type) in the fixed class order."""
    classes = K.STORM_CLASSES if classes is None else classes
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(classes)],
                                 "ordinal int, storm_type string")


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Distinct hand labels as a class table."""
    return labels.select(
        F.col("stnNum").cast("int").alias("station_id"), "date",
        F.col("stormType").alias("storm_type"),
    ).distinct()


def class_counts(classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct events per storm type in the fixed order, with empty classes;
    ``share`` is over all distinct events (per ``by`` group when given)."""
    by = [] if by is None else by
    ev = classes.select(*by, *KEY, "storm_type").distinct()
    counts = ev.groupBy(*by, "storm_type").agg(F.count(F.lit(1)).alias("events"))
    if by:
        # every group lists every class, generated from the group's own row
        grid = ev.groupBy(*by).agg(F.count(F.lit(1)).alias("_total")).withColumn(
            "_c", F.explode(F.array(*[F.struct(F.lit(i + 1).alias("ordinal"),
                                               F.lit(c).alias("storm_type"))
                                      for i, c in enumerate(K.STORM_CLASSES)]))
        ).select(*by, "_total", "_c.ordinal", "_c.storm_type")
    else:
        # one group: its total is a single number
        grid = class_table(classes.sparkSession).withColumn("_total", F.lit(ev.count()))
    out = grid.join(counts, [*by, "storm_type"], "left").fillna(0, ["events"])
    return out.select(
        *by, "ordinal", "storm_type", F.col("events").cast("bigint").alias("events"),
        C.safe_ratio(F.col("events").cast("double"), F.col("_total")).alias("share"),
    ).orderBy(*by, "ordinal")


def station_class_counts(classes: DataFrame) -> DataFrame:
    """Station by storm-type counts, zero-filled. The pivot values are fixed,
    so no extra pass discovers them."""
    wide = classes.groupBy("station_id").pivot("storm_type", K.STORM_CLASSES).count()
    return wide.select(
        "station_id",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(K.snake(c))
          for c in K.STORM_CLASSES],
    )


def add_record_span(df: DataFrame, start: str, end: str, name: str = "record_years",
                    inclusive: bool = True) -> DataFrame:
    span = F.col(end) - F.col(start) + (1 if inclusive else 0)
    return df.withColumn(name, span.cast("int"))


def station_storm_rates(counts: DataFrame, stations: DataFrame, inclusive: bool = True) -> DataFrame:
    """Group totals and annual rates per station of the register."""
    st = stations.select(
        F.col("stnNum").cast("int").alias("station_id"),
        F.col("stnLon").alias("lon"), F.col("stnLat").alias("lat"),
        "stnDataStartYear", "stnDataEndYear",
    ).transform(lambda d: add_record_span(d, "stnDataStartYear", "stnDataEndYear",
                                          inclusive=inclusive))
    conv = sum(F.col(K.snake(c)) for c in K.CONVECTIVE_CLASSES)
    nonconv = sum(F.col(K.snake(c)) for c in K.NON_CONVECTIVE_CLASSES)
    total = sum(F.col(K.snake(c)) for c in K.STORM_CLASSES)
    years = F.col("record_years").cast("double")
    return counts.join(st, "station_id", "inner").select(
        "station_id", "lon", "lat", "record_years",
        conv.cast("bigint").alias("convective"),
        nonconv.cast("bigint").alias("non_convective"),
        total.cast("bigint").alias("storm_count"),
        C.safe_ratio(conv.cast("double"), years).alias("convective_rate"),
        C.safe_ratio(nonconv.cast("double"), years).alias("non_convective_rate"),
    )


def station_storm_shares(rates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each class and storm group over the eight-class total per station."""
    j = rates.join(counts, "station_id", "inner")
    total = F.col("storm_count").cast("double")
    return j.select(
        "station_id",
        *[C.safe_ratio(F.col(K.snake(c)).cast("double"), total).alias(f"share_{K.snake(c)}")
          for c in K.STORM_CLASSES],
        C.safe_ratio(F.col("convective").cast("double"), total).alias("share_convective"),
        C.safe_ratio(F.col("non_convective").cast("double"), total).alias("share_non_convective"),
    )


def quantile_classes(df: DataFrame, column: str, k: int = 7, key: str = "station_id") -> DataFrame:
    """k equal-count classes of a column: breaks are the interpolated
    quantiles at 1/k .. (k-1)/k; the class is one more than the number of
    breaks strictly below the value, so upper bounds are inclusive and ties
    share a class. The k - 1 breaks are computed first (one aggregate over
    the stations) and attached to every row as a literal array."""
    vals = df.filter(F.col(column).isNotNull())
    probs = [i / k for i in range(1, k)]
    found = vals.agg(F.percentile(F.col(column), probs)).first()[0]
    if found is None:
        return vals.select(key, column, F.lit(None).cast("int").alias("map_class"),
                           F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"))
    j = vals.withColumn("_b", F.array(*[F.lit(float(b)) for b in found]))
    below = F.aggregate("_b", F.lit(0), lambda acc, b: acc + F.when(b < F.col(column), 1).otherwise(0))
    j = j.withColumn("map_class", (below + 1).cast("int"))
    return j.select(
        key, column, "map_class",
        F.when(F.col("map_class") > 1, F.element_at("_b", F.col("map_class") - 1)).alias("lower"),
        F.when(F.col("map_class") < k, F.element_at("_b", F.col("map_class"))).alias("upper"),
    )


def reclassify_spurious(df: DataFrame, gust: float = 150.0, ratio: float = 9.0) -> DataFrame:
    """Very high, very peaky gusts become 'Unclassified' unless already a spike."""
    spurious = (F.col("windgust") > gust) & (F.col("gustratio") > ratio) & (F.col("storm_type") != "Spike")
    return df.withColumn(
        "storm_type", F.when(spurious, F.lit("Unclassified")).otherwise(F.col("storm_type")))


def classified_peaks(classes: DataFrame, features: DataFrame) -> DataFrame:
    """Daily peak features with storm type, storm group and season."""
    j = classes.select(*KEY, "storm_type").join(
        features.select(*KEY, "ts", "windgust", "gustratio"), KEY, "inner")
    j = reclassify_spurious(j)
    return j.select(*KEY, "ts", "windgust", "gustratio", "storm_type",
                    C.storm_group("storm_type").alias("storm_group"),
                    C.season("date").alias("season"))


def grouped(cp: DataFrame) -> DataFrame:
    return cp.filter(F.col("storm_group").isNotNull())


def gust_quantiles(cp: DataFrame, probs: tuple[float, float] = (0.5, 0.99)) -> DataFrame:
    """Exact interpolated quantiles of peak gust per storm type and overall.
    Spark's exact percentile keeps a count per distinct value, so its state
    is bounded by the gust resolution, not the number of rows."""
    g = grouped(cp)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.percentile("windgust", probs[0]).alias("p50"),
            F.percentile("windgust", probs[1]).alias("p99")]
    per_type = g.groupBy("storm_type").agg(*aggs)
    overall = g.agg(*aggs).select(F.lit("All").alias("storm_type"), "n", "p50", "p99")
    return per_type.unionByName(overall)


def seasonal_counts(cp: DataFrame) -> DataFrame:
    return grouped(cp).groupBy("storm_type", "season").agg(F.count(F.lit(1)).alias("events"))


def gust_histogram(cp: DataFrame, lo: float = 60.0, hi: float = 197.5, width: float = 2.5) -> DataFrame:
    """Counts and density of peak gusts per storm group; the top edge is
    folded into the last bin and empty bins are kept."""
    n = int(round((hi - lo) / width))
    g = grouped(cp).filter(F.col("windgust").between(lo, hi))
    b = F.least(F.floor((F.col("windgust") - lo) / width), F.lit(n - 1)).cast("int")
    counts = g.groupBy("storm_group", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("storm_group").agg(F.sum("count").alias("_total"))
    # every group's fixed bins, generated from the group's own row
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    out = grid.join(counts, ["storm_group", "bin"], "left").fillna(0, ["count"])
    return out.select(
        "storm_group",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / (F.col("_total") * F.lit(width))).alias("density"),
    )


def record_length_histogram(register: DataFrame, width: float = 5.0) -> DataFrame:
    """Station counts by record length and by percent complete in 5-unit
    bins; 100 percent falls in the last bin."""
    years = register.select(F.lit("record_years").alias("measure"),
                            F.col("record_years").cast("double").alias("v"))
    pct = register.select(F.lit("pct_complete").alias("measure"),
                          F.col("pct_complete").cast("double").alias("v"))
    both = years.unionByName(pct).filter(F.col("v").isNotNull())
    k = F.floor(F.col("v") / width)
    k = F.when((F.col("measure") == "pct_complete") & (F.col("v") == 100.0), k - 1).otherwise(k)
    return both.groupBy("measure", (k * width).cast("double").alias("bin_low")).agg(
        F.count(F.lit(1)).alias("stations")
    ).select("measure", "bin_low", (F.col("bin_low") + width).alias("bin_high"), "stations")


def compare_schemes(labels: DataFrame, ratio_classes: DataFrame) -> DataFrame:
    """Hand-assigned storm type against the ratio-rule category."""
    return (distinct_labels(labels).join(ratio_classes.select(*KEY, "category"), KEY, "inner")
            .groupBy("storm_type", "category").agg(F.count(F.lit(1)).alias("events")))


def labelled_events(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Event rows aligned with their labels by key."""
    return series.join(distinct_labels(labels), KEY, "inner")


def mean_profiles(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Composite mean of each measure by storm type and minute offset."""
    measures = ["windgust", "tempanom", "stnpanom", "dpanom", "windspd", "rainfall"]
    return labelled_events(series, labels).groupBy("storm_type", "tdiff").agg(
        F.count(F.lit(1)).alias("events"), *[F.avg(m).alias(m) for m in measures])


def class_profiles(complete: DataFrame, classes: DataFrame) -> DataFrame:
    """Mean of each filled measure by storm type and minute offset, over the
    complete events that ``classes`` (station_id, date, storm_type) names."""
    return complete.join(classes.select(*KEY, "storm_type"), KEY).groupBy("storm_type", "tdiff").agg(
        F.count(F.lit(1)).alias("events"), *[F.avg(m).alias(m) for m in K.CLASSIFIER_CHANNELS])


def class_metrics(features: DataFrame, classes: DataFrame, names: list[str]) -> DataFrame:
    """The spread of each feature within every storm type: mean and interpolated
    quantiles of its non-null values, exact whatever the number of events."""
    joined = features.join(classes.select(*KEY, "storm_type"), KEY)
    long = joined.select("storm_type", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])).alias("f")).select(
        "storm_type", "f.feature", "f.value")
    by, shares = ["storm_type", "feature"], {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    means = long.groupBy(*by).agg(F.count(F.lit(1)).alias("events"), F.count("value").alias("n"), F.avg("value").alias("mean"))
    spread = exact_quantiles(long, by, "value", list(shares.values()))
    return means.join(spread, by, "left").select(
        *by, "events", "n", "mean", *[F.get("quantiles", F.lit(i)).alias(n) for i, n in enumerate(shares)])


def events_of_class(series: DataFrame, classes: DataFrame, types: list[str]) -> DataFrame:
    """Semi join: the series of events whose class is one of ``types``."""
    keys = classes.filter(F.col("storm_type").isin(*types)).select(*KEY)
    return series.join(keys, KEY, "left_semi")


def spike_review_set(series: DataFrame, labels: DataFrame) -> DataFrame:
    return events_of_class(series, distinct_labels(labels), ["Spike"]).select(
        *KEY, "tdiff", "windgust", "tempanom", "stnpanom", "dpanom", "windspd", "winddir", "rainfall")


def labelled_training_set(labels: DataFrame, complete: DataFrame) -> DataFrame:
    """Distinct labels that describe a complete event."""
    return distinct_labels(labels).join(complete.select(*KEY), KEY, "left_semi")
