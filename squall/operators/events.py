"""Event series: the two hours around every strong daily peak, gated on
missing data, then completed for the classifier.

All windows here are partitioned by the event key (station, date): an event
holds at most 121 rows, so no task ever holds more than a bounded group,
however skewed the stations are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.functions import constants as K
from squall.operators.peaks import peak_windows

KEY = ["station_id", "date"]

SERIES_COLUMNS = ["station_id", "date", "tdiff", "ts", "windgust", "temp", "tempanom", "windspd",
                  "winddir", "windchange", "u", "v", "uanom", "vanom", "stnp", "stnpanom",
                  "rainfall", "rh", "dewpoint", "dpanom"]

_WINDOW_COLUMNS = ["windgust", "temp", "windspd", "winddir", "stnp", "rainfall", "rh", "dewpoint"]


def candidate_windows(clean: DataFrame, peaks: DataFrame, threshold: float = K.EVENT_THRESHOLD,
                      half_width: int = K.EVENT_HALF_WIDTH) -> DataFrame:
    """Rows around each daily peak strictly above the threshold; the filter
    runs before the interval join, so weak days never reach it."""
    events = peaks.filter(F.col("windgust") > F.lit(threshold))
    return (peak_windows(clean, events, half_width, half_width, _WINDOW_COLUMNS)
            .withColumnRenamed("peak_date", "date"))


def windows_of_events(windows: DataFrame, threshold: float = K.EVENT_THRESHOLD,
                      half_width: int = K.EVENT_HALF_WIDTH) -> DataFrame:
    """The candidate event rows cut from shared peak windows (rows of
    :func:`peak_windows` around every daily peak at a radius of at least
    ``half_width``), so the clean table is not joined again."""
    return (windows.filter((F.col("peak_gust") > F.lit(threshold))
                           & F.col("tdiff").between(-half_width, half_width))
            .withColumnRenamed("peak_date", "date"))


def _missing_pct(c: str) -> F.Column:
    return F.lit(100.0) * F.sum(F.col(c).isNull().cast("long")) / F.count(F.lit(1))


def event_quality_gate(clean: DataFrame, peaks: DataFrame, threshold: float = K.EVENT_THRESHOLD,
                       half_width: int = K.EVENT_HALF_WIDTH,
                       columns: list[str] | None = None,
                       max_missing: float = K.GATE_MAX_MISSING_PCT) -> DataFrame:
    """Per candidate event: rows present, percent missing of each gated
    column (over the rows present), and whether all are within the limit."""
    return gate_candidates(candidate_windows(clean, peaks, threshold, half_width), columns,
                           max_missing)


def gate_candidates(w: DataFrame, columns: list[str] | None = None,
                    max_missing: float = K.GATE_MAX_MISSING_PCT) -> DataFrame:
    """The missing-data gate over candidate event rows (keyed by event)."""
    columns = K.GATE_COLUMNS if columns is None else columns
    out = w.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_missing_pct(c).alias(f"pct_missing_{c}") for c in columns],
    )
    ok = F.lit(True)
    for c in columns:
        ok = ok & (F.col(f"pct_missing_{c}") <= F.lit(max_missing))
    return out.withColumn("accepted", ok)


def event_series(clean: DataFrame, peaks: DataFrame, threshold: float = K.EVENT_THRESHOLD,
                 half_width: int = K.EVENT_HALF_WIDTH, span: int = K.ROLLING_SPAN_MIN,
                 gate_columns: list[str] | None = None,
                 max_missing: float = K.GATE_MAX_MISSING_PCT) -> DataFrame:
    """The series of every accepted event: measures, wind components,
    anomalies from the event mean and the rolling direction change."""
    return series_of_candidates(candidate_windows(clean, peaks, threshold, half_width), span,
                                gate_columns, max_missing)


def series_of_candidates(w: DataFrame, span: int = K.ROLLING_SPAN_MIN,
                         gate_columns: list[str] | None = None,
                         max_missing: float = K.GATE_MAX_MISSING_PCT) -> DataFrame:
    """The event series from candidate event rows (keyed by event): the gate,
    wind components, anomalies and the rolling direction change."""
    gate_columns = K.GATE_COLUMNS if gate_columns is None else gate_columns
    ev = Window.partitionBy(*KEY)
    n = F.count(F.lit(1)).over(ev)
    ok = F.lit(True)
    for c in gate_columns:
        missing = F.sum(F.col(c).isNull().cast("long")).over(ev)
        ok = ok & (F.lit(100.0) * missing <= F.lit(max_missing) * n)
    w = w.withColumn("_ok", ok).filter("_ok").drop("_ok")
    w = w.withColumns({
        "u": C.wind_u("windspd", "winddir"),
        "v": C.wind_v("windspd", "winddir"),
    })
    w = w.withColumns({
        "tempanom": F.col("temp") - F.avg("temp").over(ev),
        "stnpanom": F.col("stnp") - F.avg("stnp").over(ev),
        "dpanom": F.col("dewpoint") - F.avg("dewpoint").over(ev),
        "uanom": F.col("u") - F.avg("u").over(ev),
        "vanom": F.col("v") - F.avg("v").over(ev),
    })
    frame = Window.partitionBy(*KEY).orderBy("tdiff").rangeBetween(-(span - 1), 0)
    w = w.withColumn(
        "windchange",
        C.direction_change(F.col("winddir"), F.first("winddir", ignorenulls=False).over(frame)))
    return w.select(*SERIES_COLUMNS)


def events_per_station(series: DataFrame) -> DataFrame:
    """Distinct events per station with their row count and date range."""
    per_event = series.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_event.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("rows").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _between(c: str, at: F.Column, before: F.Column, after: F.Column) -> F.Column:
    """``c`` at place ``at``, or the value on the straight line between the (at, v)
    pairs ``before`` and ``after``; beyond the first and last value the nearest one."""
    line = before["v"] + (after["v"] - before["v"]) * C.safe_ratio(
        (at - before["at"]).cast("double"), (after["at"] - before["at"]).cast("double"))
    return F.coalesce(F.col(c), F.when(before.isNull(), after["v"]).when(after.isNull(), before["v"]).otherwise(line))


def _around(c: str, at: str) -> tuple[F.Column, F.Column]:
    """The nearest (at, v) of ``c`` in the event, up to each row and from it on. Both
    frames grow row by row, the second from the event's end: a frame that shrinks is
    read again for each row."""
    spot = F.when(F.col(c).isNotNull(), F.struct(F.col(at).alias("at"), F.col(c).alias("v")))
    forward, backward = (Window.partitionBy(*KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
                         for order in (F.asc("tdiff"), F.desc("tdiff")))
    return F.last(spot, ignorenulls=True).over(forward), F.last(spot, ignorenulls=True).over(backward)


def fill_within_events(series: DataFrame, channels: list[str]) -> DataFrame:
    """``series`` with the gaps of each channel filled linearly in time, event by event."""
    return series.withColumns({c: _between(c, F.col("tdiff"), *_around(c, "tdiff")) for c in channels})


def fill_along_stations(series: DataFrame, channels: list[str]) -> DataFrame:
    """``series`` with the gaps of each channel filled along the whole station: its
    events are laid end to end, and a gap may run on into the next ones. Neighbouring
    rows are one step apart, whatever time lies between them.

    Rows are only ordered within their event. An event hands on how many rows it has
    and its first and last values, and only these short summaries, one a day at most,
    are ordered by station."""
    rows = series.withColumn("_i", F.row_number().over(Window.partitionBy(*KEY).orderBy("tdiff")))
    ends = []
    for c in channels:
        spot = F.when(F.col(c).isNotNull(), F.struct(F.col("_i").cast("long").alias("at"), F.col(c).alias("v")))
        ends += [F.min(spot).alias(f"_first_{c}"), F.max(spot).alias(f"_last_{c}")]
    events = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), *ends)
    before, after = (Window.partitionBy("station_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.asc("date"), F.desc("date")))
    events = events.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    def placed(name):
        return F.when(F.col(name).isNotNull(), F.struct((F.col("_start") + F.col(f"{name}.at")).alias("at"), F.col(f"{name}.v").alias("v")))
    handed = [F.last(placed(f"_{end}_{c}"), ignorenulls=True).over(w).alias(f"_{side}_{c}") for c in channels
              for side, end, w in (("before", "last", before), ("after", "first", after))]
    laid = rows.join(events.select(*KEY, "_start", *handed), KEY).withColumn("_at", F.col("_start") + F.col("_i"))
    filled = {}
    for c in channels:
        own_before, own_after = _around(c, "_at")
        filled[c] = _between(c, F.col("_at"), F.coalesce(own_before, F.col(f"_before_{c}")), F.coalesce(own_after, F.col(f"_after_{c}")))
    return laid.withColumns(filled).select(*series.columns)


def _completeness(series: DataFrame, length: int, channels: list[str]) -> DataFrame:
    ev = Window.partitionBy(*KEY)
    w = series.withColumn("_n", F.count(F.lit(1)).over(ev))
    for c in channels:
        w = w.withColumn(f"_has_{c}", F.count(c).over(ev) > 0)
    empty = [F.when(~F.col(f"_has_{c}"), F.lit(c)) for c in channels]
    return w.withColumn(
        "_reason",
        F.when(F.col("_n") != F.lit(length), F.lit("short"))
        .when(F.size(F.array_compact(F.array(*empty))) > 0,
              F.concat(F.lit("channel all null: "),
                       F.array_join(F.array_compact(F.array(*empty)), ","))),
    )


def complete_events(series: DataFrame, half_width: int = K.EVENT_HALF_WIDTH,
                    channels: list[str] | None = None, scope: str = "event") -> DataFrame:
    """Events with every minute offset present, each channel gap-filled
    within its own event (or across the station's events with
    ``scope="station"``); events with a channel entirely NULL are dropped."""
    channels = K.FILLED_CHANNELS if channels is None else channels
    w = _completeness(series, 2 * half_width + 1, channels).filter(F.col("_reason").isNull())
    fill = {"event": fill_within_events, "station": fill_along_stations}[scope]
    return fill(w.select(*KEY, "tdiff", *channels), channels)


def complete_event_rejects(series: DataFrame, half_width: int = K.EVENT_HALF_WIDTH,
                           channels: list[str] | None = None) -> DataFrame:
    """Each event dropped on the way to the classifier, with its reason:
    'short', or the channels left entirely NULL."""
    channels = K.FILLED_CHANNELS if channels is None else channels
    w = _completeness(series, 2 * half_width + 1, channels).filter(F.col("_reason").isNotNull())
    return w.groupBy(*KEY).agg(F.first("_n").alias("n_rows"), F.first("_reason").alias("reason"))


def event_tensors(complete: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """One channel-major array of arrays per event, in time order. The list
    gathered per event is bounded by the event length."""
    channels = K.CLASSIFIER_CHANNELS if channels is None else channels
    rows = F.sort_array(F.collect_list(F.struct("tdiff", *channels)))
    def field(c):
        return F.transform("_rows", lambda r: r[c])

    return complete.groupBy(*KEY).agg(rows.alias("_rows")).select(
        *KEY, F.array(*[field(c) for c in channels]).alias("channels"))


def archive_series(archive: DataFrame, half_width: int = K.EVENT_HALF_WIDTH) -> DataFrame:
    """Archived events (stnNum, date, stormType and one list of minute values per
    measure) as series rows: gust as it is, the other measures less the event's
    mean. Events whose lists do not cover every minute, or hold no value at all,
    are left out; a repeated key counts once."""
    lists = ["windgust", "temp", "stnp", "dewpoint"]
    whole = archive.dropDuplicates(["stnNum", "date"])
    for c in lists:
        whole = whole.where((F.size(c) == 2 * half_width + 1) & F.exists(c, lambda x: x.isNotNull()))

    def mean(c):
        return F.aggregate(F.array_compact(F.col(c)), F.lit(0.0), lambda a, x: a + x) / F.size(F.array_compact(F.col(c)))

    names = {"temp": "tempanom", "stnp": "stnpanom", "dewpoint": "dpanom"}
    # a mean is taken once per event, before its lists become rows, not once per minute
    rows = whole.withColumns({f"_mean_{c}": mean(c) for c in names}).select(
        F.col("stnNum").cast("int").alias("station_id"), "date", *[f"_mean_{c}" for c in names],
        F.posexplode(F.arrays_zip(*lists)).alias("at", "r"))
    return rows.select("station_id", "date", (F.col("at") - half_width).alias("tdiff"), F.col("r")["windgust"].alias("windgust"), *[
        (F.col("r")[c] - F.col(f"_mean_{c}")).alias(n) for c, n in names.items()])


def lookup_events(series: DataFrame, keys: DataFrame) -> DataFrame:
    """The series of the given (station_id, date) events. A semi join, so a
    key listed twice returns its rows once; on a station-partitioned series
    a station filter on ``keys`` also prunes partitions."""
    return series.join(keys.select(*KEY), KEY, "left_semi")
