"""Ingest of minute observations: place each row in UTC, keep one row per
station-minute, mask values by quality flag, and quarantine what cannot be
placed.

Shuffle plan: the station register is small and is broadcast by Spark's
size-checked join selection; the only shuffle is one into ranges of (station,
local standard minute), so a hot station spreads over all tasks, and the table
can be written from those ranges without another shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.functions import constants as K
from squall.sources.storage import in_ranges

CLEAN_COLUMNS = (
    ["station_id", "ts", "date", "ts_lst", "state"] + K.MEASURES + ["rh", "source_file"]
)


def local_standard_time(obs: DataFrame) -> DataFrame:
    """Adds ``ts_lst`` from the local standard time fields; the wall-clock
    fields, which include daylight saving, are ignored."""
    return obs.withColumn(
        "ts_lst",
        C.timestamp_ntz("year_lst", "month_lst", "day_lst", "hour_lst", "minute_lst"),
    )


def station_states(stations: DataFrame, offsets: dict[str, int] | None = None) -> DataFrame:
    """Station number, cleaned state and its UTC offset (NULL when unknown)."""
    return stations.select(
        F.col("stnNum").cast("int").alias("station_id"),
        C.clean_state("stnState").alias("state"),
    ).withColumn("utc_offset_min", C.utc_offset_minutes("state", offsets))


def place_observations(obs: DataFrame, stations: DataFrame,
                       offsets: dict[str, int] | None = None) -> DataFrame:
    """Every minute row with its station's state and offset, and a reject
    reason where it cannot be placed in UTC (unknown station or state)."""
    st = station_states(stations, offsets).withColumn("known_station", F.lit(True))
    placed = local_standard_time(obs).join(
        st, obs["stnNum"] == st["station_id"], "left").drop("station_id")
    return placed.withColumn(
        "reject_reason",
        F.when(F.col("known_station").isNull(), F.lit("unknown_station"))
        .when(F.col("utc_offset_min").isNull(), F.lit("unknown_state")),
    )


def latest_copy(df: DataFrame, key: list[str], order: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """One row per key: the one received last. Copies that are equal in every
    ``order`` column are identical rows, so any of them may win."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def mask_by_quality(df: DataFrame, flags: dict[str, str] | None = None,
                    good: str = K.GOOD_FLAG) -> DataFrame:
    """Nulls each measure whose flag is not exactly the good flag; rows stay."""
    flags = K.MEASURE_FLAGS if flags is None else flags
    return df.withColumns({m: C.masked(m, f, good) for m, f in flags.items()})


def _masked_rows(obs: DataFrame, stations: DataFrame, offsets: dict[str, int] | None,
                 humidity_from_masked: bool, receipt: tuple[str, ...]) -> DataFrame:
    """Placeable rows, repeats kept, still without their UTC time."""
    placed = place_observations(obs, stations, offsets).filter(F.col("reject_reason").isNull())
    rh = C.relative_humidity(C.nan_to_null("temp"), C.nan_to_null("dewpoint"))
    if humidity_from_masked:
        rh = C.relative_humidity(C.masked("temp", "tempq"), C.masked("dewpoint", "dewpointq"))
    return placed.withColumn("rh", rh).transform(mask_by_quality).select(
        F.col("stnNum").cast("int").alias("stnNum"), "utc_offset_min",
        *[c for c in CLEAN_COLUMNS if c not in ("station_id", "ts", "date")],
        *[c for c in receipt if c not in CLEAN_COLUMNS])


def _in_utc(rows: DataFrame, receipt: tuple[str, ...]) -> DataFrame:
    out = rows.withColumnRenamed("stnNum", "station_id").withColumn("ts", C.minus_minutes("ts_lst", "utc_offset_min")).withColumn("date", F.to_date("ts"))
    return out.select(*CLEAN_COLUMNS, *[c for c in receipt if c not in CLEAN_COLUMNS])


def received_rows(obs: DataFrame, stations: DataFrame, offsets: dict[str, int] | None = None,
                  humidity_from_masked: bool = False, receipt: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """The rows of :func:`clean_observations_with_receipt` before the latest of each
    minute is chosen: input for a merge, which chooses it anyway."""
    return _in_utc(_masked_rows(obs, stations, offsets, humidity_from_masked, receipt), receipt)


def clean_observations_with_receipt(obs: DataFrame, stations: DataFrame,
                                    offsets: dict[str, int] | None = None,
                                    humidity_from_masked: bool = False,
                                    receipt: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """The clean table plus the ``receipt`` columns of each winning row, by
    which the latest row of a minute wins here and in later merges. Humidity comes from the raw temperature and
    dew point, as the published tables do; ``humidity_from_masked`` derives
    it from the quality-masked values instead."""
    # masked before the shuffle, which then carries no flags
    rows = _masked_rows(obs, stations, offsets, humidity_from_masked, receipt)
    # ranges of (station, minute) bring copies together, and are the ranges that the table is written in
    laid = in_ranges(rows, obs.count(), "stnNum", "ts_lst")
    return _in_utc(latest_copy(laid, ["stnNum", "ts_lst"], receipt), receipt)


def clean_observations(obs: DataFrame, stations: DataFrame,
                       offsets: dict[str, int] | None = None,
                       humidity_from_masked: bool = False) -> DataFrame:
    """One row per (station_id, ts): deduplicated (latest receipt wins),
    quality-masked, in UTC, with relative humidity from the unmasked
    temperature and dew point (or the masked ones, if asked)."""
    return clean_observations_with_receipt(obs, stations, offsets,
                                           humidity_from_masked).drop("received_at")


def observation_rejects(obs: DataFrame, stations: DataFrame,
                        offsets: dict[str, int] | None = None) -> DataFrame:
    """Minute rows (repeats kept) that cannot be placed in UTC, with a reason."""
    return (
        place_observations(obs, stations, offsets)
        .filter(F.col("reject_reason").isNotNull())
        .select("stnNum", "ts_lst", "source_file", F.col("reject_reason").alias("reason"))
    )


def station_register(stations: DataFrame, offsets: dict[str, int] | None = None) -> DataFrame:
    """The station list with trimmed text, typed numbers, record length and
    UTC offset."""
    return stations.select(
        F.col("stnNum").cast("bigint").alias("station_id"),
        F.trim("stnName").alias("name"),
        C.clean_state("stnState").alias("state"),
        F.col("stnLat").cast("double").alias("lat"),
        F.col("stnLon").cast("double").alias("lon"),
        F.col("stnElev").cast("double").alias("elevation"),
        F.col("stnDataStartYear").cast("int").alias("start_year"),
        F.col("stnDataEndYear").cast("int").alias("end_year"),
        (F.col("stnDataEndYear") - F.col("stnDataStartYear") + 1).cast("int").alias("record_years"),
        C.utc_offset_minutes(C.clean_state("stnState"), offsets).cast("int").alias("utc_offset_min"),
        F.coalesce(F.length(F.trim("stnClose")) > 0, F.lit(False)).alias("closed"),
        F.col("pctComplete").cast("double").alias("pct_complete"),
        F.col("pctY").cast("double").alias("pct_y"),
    )


def hq_station_selection(hq: DataFrame, stations: DataFrame) -> DataFrame:
    """Curated training stations that are in the register, with location,
    record years and completeness."""
    st = stations.select(
        F.col("stnNum").cast("bigint").alias("station_id"),
        F.trim("stnName").alias("name"),
        C.clean_state("stnState").alias("state"),
        F.col("stnLat").alias("lat"),
        F.col("stnLon").alias("lon"),
    )
    return hq.select(
        F.col("stnNum").cast("bigint").alias("station_id"),
        (F.col("stnDataEnd") - F.col("stnDataSta") + 1).cast("int").alias("record_years"),
        F.col("pctComplet").alias("pct_complete"),
        F.col("pctY").alias("pct_y"),
    ).join(st, "station_id", "inner").select(
        "station_id", "name", "state", "lat", "lon", "record_years", "pct_complete", "pct_y")


def station_completeness(clean: DataFrame) -> DataFrame:
    """Per station and local-standard year: days with data, minutes, and the
    percentages of complete minutes and good gust and temperature values.

    Two-level aggregation: per station-day first (partial aggregation on the
    map side), then per year, so no distinct-count state is kept."""
    daily = clean.groupBy("station_id", F.to_date("ts_lst").alias("day_lst")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count("windgust").alias("gust_good"),
        F.count("temp").alias("temp_good"),
    )
    return daily.groupBy("station_id", F.year("day_lst").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("minutes").alias("minutes"),
        F.sum("gust_good").alias("gust_good"),
        F.sum("temp_good").alias("temp_good"),
    ).select(
        "station_id", "year", "days", "minutes",
        (F.lit(100.0) * F.col("minutes") / (F.lit(1440) * F.col("days"))).alias("pct_complete"),
        (F.lit(100.0) * F.col("gust_good") / F.col("minutes")).alias("pct_gust_good"),
        (F.lit(100.0) * F.col("temp_good") / F.col("minutes")).alias("pct_temp_good"),
    )
