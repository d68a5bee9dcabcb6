"""Daily peaks and what surrounds them.

The window around a peak is an **interval join**: each peak is exploded to
the UTC dates its window touches (one or two), equi-joined to the clean
observations on (station, date), then filtered to the interval. A peak
therefore meets at most two days of its station's rows, never the whole
record, and no nested-loop join is planned. Features that need the rows in
time order use window functions partitioned by the peak key; everything
else is a plain aggregate with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.functions import constants as K

KEY = ["station_id", "date"]

PEAK_COLUMNS = ["station_id", "date", "ts", "ts_lst", "windgust", "windspd", "winddir",
                "temp", "dewpoint", "rh", "mslp", "stnp", "rainfall"]

FEATURE_COLUMNS = ["gustratio", "pretemp", "posttemp", "temprise", "tempdrop", "dirrate",
                   "prsdrop", "prsrise", "emergence", "prerain", "postrain"]


def daily_peaks(clean: DataFrame, variable: str = "windgust") -> DataFrame:
    """The whole row at each station-day's maximum of ``variable``; the
    earliest minute wins a tie, and days without a value have no row.
    ``row_number() = 1`` plans as a window group limit, which trims each
    partition before the sort."""
    w = Window.partitionBy(*KEY).orderBy(F.col(variable).desc(), F.col("ts").asc())
    return (
        clean.filter(F.col(variable).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(*PEAK_COLUMNS)
    )


def daily_statistics(clean: DataFrame) -> DataFrame:
    """Thirteen daily aggregates per station and UTC day; a day whose values
    are all NULL keeps its row with NULL statistics."""
    return clean.groupBy(*KEY).agg(
        F.avg("windgust").alias("windgust_mean"),
        F.stddev_samp("windgust").alias("windgust_std"),
        F.max("windgust").alias("windgust_max"),
        F.avg("windspd").alias("windspd_mean"),
        F.stddev_samp("windspd").alias("windspd_std"),
        F.max("windspd").alias("windspd_max"),
        F.avg("temp").alias("temp_mean"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.max("temp1max").alias("temp1max_max"),
        F.min("temp1min").alias("temp1min_min"),
        F.avg("dewpoint").alias("dewpoint_mean"),
        F.max("dewpoint").alias("dewpoint_max"),
    )


def peak_windows(clean: DataFrame, peaks: DataFrame, before: int, after: int,
                 columns: list[str]) -> DataFrame:
    """Interval join: every clean row of the peak's station with ts in
    [peak - before, peak + after] minutes, both ends included, across dates.

    Output: station_id, peak_date, peak_ts, peak_gust, tdiff (minutes from the
    peak), ts and the requested columns."""
    p = peaks.select(
        "station_id",
        F.col("date").alias("peak_date"),
        F.col("ts").alias("peak_ts"),
        F.col("windgust").alias("peak_gust"),
    ).withColumn(
        "obs_date",
        F.explode(F.sequence(
            F.to_date(F.timestamp_add("MINUTE", F.lit(-before), "peak_ts")),
            F.to_date(F.timestamp_add("MINUTE", F.lit(after), "peak_ts")),
        )),
    )
    o = clean.select("station_id", F.col("date").alias("obs_date"), "ts", *columns)
    joined = o.join(p, ["station_id", "obs_date"], "inner")
    tdiff = F.timestamp_diff("MINUTE", F.col("peak_ts"), F.col("ts")).cast("int")
    return (
        joined.withColumn("tdiff", tdiff)
        .filter(F.col("tdiff").between(-before, after))
        .drop("obs_date")
    )


def _rolling_firsts(w: DataFrame, partition: list[str], span: int,
                    columns: list[str]) -> DataFrame:
    """For each row r, the value of each column at the earliest row of the
    same partition with ts > ts(r) - span minutes (NULLs respected). Minutes
    are whole, so the frame is tdiff in [tdiff(r) - span + 1, tdiff(r)]."""
    frame = Window.partitionBy(*partition).orderBy("tdiff").rangeBetween(-(span - 1), 0)
    return w.withColumns({f"{c}_first": F.first(c, ignorenulls=False).over(frame) for c in columns})


def _emergence(peak: str, gusts: F.Column, k: int) -> F.Column:
    """Peak over the mean of the 2nd to (k+1)-th largest gusts; ties count
    separately and fewer values are used when fewer exist. The list is
    bounded by the window length."""
    top = F.slice(F.sort_array(gusts, asc=False), 2, k)
    total = F.aggregate(top, F.lit(0.0), lambda acc, x: acc + x)
    return C.safe_ratio(F.first(peak), C.safe_ratio(total, F.size(top).cast("double")))


def _feature_aggs(inside: F.Column, k: int = 10) -> list[F.Column]:
    """Aggregates of the eleven peak features over rows where ``inside``."""
    def within(c):
        return F.when(inside, c)
    before = inside & (F.col("tdiff") <= 0)
    after = inside & (F.col("tdiff") >= 0)
    return [
        C.safe_ratio(F.first("peak_gust"), F.avg(within(F.col("windgust")))).alias("gustratio"),
        F.avg(F.when(before, F.col("temp"))).alias("pretemp"),
        F.avg(F.when(after, F.col("temp"))).alias("posttemp"),
        F.max(within(F.col("temp") - F.col("temp_first"))).alias("temprise"),
        F.min(within(F.col("temp") - F.col("temp_first"))).alias("tempdrop"),
        F.max(within(C.direction_change("winddir", "winddir_first"))).alias("dirrate"),
        F.min(within(F.col("stnp") - F.col("stnp_first"))).alias("prsdrop"),
        F.max(within(F.col("stnp") - F.col("stnp_first"))).alias("prsrise"),
        _emergence("peak_gust", F.collect_list(within(F.col("windgust"))), k).alias("emergence"),
        F.coalesce(F.sum(F.when(before, F.col("rainfall"))), F.lit(0.0)).alias("prerain"),
        F.coalesce(F.sum(F.when(after, F.col("rainfall"))), F.lit(0.0)).alias("postrain"),
    ]


def daily_peak_features(clean: DataFrame, peaks: DataFrame,
                        half_width: int = K.EVENT_HALF_WIDTH,
                        span: int = K.ROLLING_SPAN_MIN, k: int = 10) -> DataFrame:
    """Eleven features of the weather within ``half_width`` minutes of each
    daily peak, whatever its size."""
    cols = ["windgust", "temp", "stnp", "winddir", "rainfall"]
    w = peak_windows(clean, peaks, half_width, half_width, cols)
    part = ["station_id", "peak_date"]
    w = _rolling_firsts(w, part, span, ["temp", "stnp", "winddir"])
    return (
        w.groupBy(*part).agg(F.first("peak_ts").alias("ts"), F.first("peak_gust").alias("windgust"),
                             *_feature_aggs(F.lit(True), k))
        .withColumnRenamed("peak_date", "date")
        .select(*KEY, "ts", "windgust", *FEATURE_COLUMNS)
    )


def _ratio_aggs(inside: F.Column | None = None) -> list[F.Column]:
    pre = F.col("tdiff") <= 0
    post = F.col("tdiff") >= 0
    if inside is not None:
        pre, post = pre & inside, post & inside
    v1 = F.avg(F.when(pre, F.col("windgust")))
    v2 = F.avg(F.when(post, F.col("windgust")))
    return [v1.alias("v1"), v2.alias("v2")]


def _ratio_columns() -> dict[str, F.Column]:
    return {"r1": C.safe_ratio("windgust", "v1"), "r2": C.safe_ratio("windgust", "v2")}


def classify_by_ratio(df: DataFrame, limit: float = 2.0) -> DataFrame:
    """'synoptic' when both ratios are below the limit, else 'convective'
    (a NULL ratio or one equal to the limit gives 'convective')."""
    return df.withColumn(
        "category",
        F.when((F.col("r1") < limit) & (F.col("r2") < limit), F.lit("synoptic"))
        .otherwise(F.lit("convective")),
    )


def gust_ratio_classes(clean: DataFrame, peaks: DataFrame,
                       half_width: int = K.RATIO_HALF_WIDTH, limit: float = 2.0) -> DataFrame:
    """Two-sided gust ratios of every daily peak and its ratio-rule class."""
    w = peak_windows(clean, peaks, half_width, half_width, ["windgust"])
    out = (
        w.groupBy("station_id", "peak_date").agg(
            F.first("peak_ts").alias("ts"), F.first("peak_gust").alias("peak_gust"), *_ratio_aggs())
        .withColumnRenamed("peak_date", "date")
        .withColumnRenamed("peak_gust", "windgust")
    )
    out = out.withColumns(_ratio_columns())
    return classify_by_ratio(out, limit).select(
        *KEY, "ts", "windgust", "v1", "v2", "r1", "r2", "category")


def describe_windows(windows: DataFrame, peaks: DataFrame,
                     half_width: int = K.EVENT_HALF_WIDTH,
                     ratio_half_width: int = K.RATIO_HALF_WIDTH,
                     span: int = K.ROLLING_SPAN_MIN, k: int = 10,
                     limit: float = 2.0) -> DataFrame:
    """Daily peaks with their eleven features and ratio class, from the
    rows of :func:`peak_windows` at a radius of at least the wider
    half-width: the rows are shuffled once by the peak key, and every window
    and aggregate reuses that partitioning."""
    radius = max(half_width, ratio_half_width)
    w = windows.filter(F.col("tdiff").between(-radius, radius))
    part = ["station_id", "peak_date"]
    w = w.repartition(*part).withColumn(
        "inside", F.col("tdiff").between(-half_width, half_width))
    w = _rolling_firsts(w, part + ["inside"], span, ["temp", "stnp", "winddir"])
    ratio_inside = F.col("tdiff").between(-ratio_half_width, ratio_half_width)
    agg = (
        w.groupBy(*part).agg(*_feature_aggs(F.col("inside"), k), *_ratio_aggs(ratio_inside))
        .withColumnRenamed("peak_date", "date")
    )
    out = peaks.join(agg, KEY, "inner").withColumns(_ratio_columns())
    return classify_by_ratio(out, limit)


# Measures carried by the shared window rows around every daily peak.
WINDOW_COLUMNS = ["windgust", "temp", "stnp", "winddir", "rainfall", "windspd", "rh", "dewpoint"]


def peak_descriptions(clean: DataFrame, peaks: DataFrame,
                      half_width: int = K.EVENT_HALF_WIDTH,
                      ratio_half_width: int = K.RATIO_HALF_WIDTH,
                      span: int = K.ROLLING_SPAN_MIN, k: int = 10,
                      limit: float = 2.0) -> DataFrame:
    """Daily peaks with their eleven features and ratio class from a single
    interval join at the wider half-width."""
    radius = max(half_width, ratio_half_width)
    w = peak_windows(clean, peaks, radius, radius, ["windgust", "temp", "stnp", "winddir", "rainfall"])
    return describe_windows(w, peaks, half_width, ratio_half_width, span, k, limit)
