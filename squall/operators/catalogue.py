"""The published storm catalogue, the observers' daily weather placed at the
peak minute, and their cross-tabulations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions import columns as C
from squall.operators.clean import station_states

KEY = ["station_id", "date"]

CATALOGUE_COLUMNS = [
    ("datetimeUTC", "ts"), ("datetimeLST", "ts_lst"), ("stnNum", "station_id"),
    ("windgust", "windgust"), ("windspeed", "windspd"), ("winddir", "winddir"),
    ("temperature", "temp"), ("dewpoint", "dewpoint"), ("rainfallPre", "prerain"),
    ("rainfallPost", "postrain"), ("tempPre", "pretemp"), ("tempPost", "posttemp"),
    ("meanSLP", "mslp"), ("stnPressure", "stnp"), ("gustRatio", "gustratio"),
    ("emergence", "emergence"), ("stormType", "storm_type"), ("category", "category"),
]
CATALOGUE_NAMES = [n for n, _ in CATALOGUE_COLUMNS]

WEATHER_SLOTS = ["00", "03", "06", "09", "12", "15", "18", "21"]


def storm_catalogue(descriptions: DataFrame, classes: DataFrame) -> DataFrame:
    """Classified daily peaks with their features and ratio category, in the
    published column order and names. ``descriptions`` holds the peak rows,
    features and ratio classes of each daily peak."""
    j = descriptions.join(classes.select(*KEY, "storm_type"), KEY, "inner")
    return j.select(*[F.col(src).alias(name) for name, src in CATALOGUE_COLUMNS])


def catalogue_changes(published: DataFrame, updated: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What turns one state of the catalogue into another: a row per station and UTC
    date that was 'added', 'removed' or 'changed', with its updated values (a removed
    one with those it had). Numbers count as changed when they differ by more than
    ``tolerance`` of their value."""
    day = [F.col("stnNum").alias("_station"), F.to_date("datetimeUTC").alias("date")]

    def state(rows, name):
        return rows.select(*day, F.struct(*CATALOGUE_NAMES).alias(name))
    both = state(published, "_old").join(state(updated, "_new"), ["_station", "date"], "full")
    same = F.lit(True)
    for field in updated.select(*CATALOGUE_NAMES).schema:
        old, new = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
        equal = old.eqNullSafe(new)
        if field.dataType.typeName() == "double":
            equal = equal | F.coalesce(F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
        same = same & equal
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~same, "changed"))
    row = F.coalesce("_new", "_old")
    return both.select(change.alias("change"), "date", row.alias("_row")).where("change IS NOT NULL").select(
        "change", "date", "_row.*")


def decoded_daily_weather(daily: DataFrame, stations: DataFrame, codes: DataFrame,
                          offsets: dict[str, int] | None = None,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Each daily report with a valid HHMM peak time at a station with a known
    offset, placed at the UTC minute of that peak, with the present weather
    of the nearest 3-hourly slot and the past weather of the next slot,
    decoded through the code table when the text is an integer code. Columns
    of the report named in ``keep`` stay as they are."""
    gt = F.col("gusttime")
    valid = gt.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]$")
    d = daily.filter(valid).withColumns({
        "_h": F.substring(gt, 1, 2).cast("int"),
        "_m": F.substring(gt, 3, 2).cast("int"),
    })
    st = station_states(stations, offsets).filter(F.col("utc_offset_min").isNotNull())
    d = d.join(st, d["stnNum"] == st["station_id"], "inner")
    d = d.withColumn("peak_lst", C.timestamp_ntz("YYYY", "MM", "DD", "_h", "_m")).filter(
        F.col("peak_lst").isNotNull())
    present = F.array(*[F.col(f"PresentWx{s}") for s in WEATHER_SLOTS])
    past = F.array(*[F.col(f"PastWx{s}") for s in WEATHER_SLOTS])
    d = d.select(
        F.col("station_id").cast("int").alias("station_id"),
        C.minus_minutes("peak_lst", "utc_offset_min").alias("ts"),
        "peak_lst",
        F.get(present, F.least(F.lit(7), F.floor((F.col("_h") + 1) / 3).cast("int"))).alias("_present"),
        F.get(past, F.pmod(F.floor(F.col("_h") / 3).cast("int") + 1, F.lit(8))).alias("_past"),
        "thunder", "hail", "duststorm", *keep,
    )
    table = codes.select(F.col("code").cast("int").alias("_code"), "description")
    for raw, out in (("_present", "present_weather"), ("_past", "past_weather")):
        trimmed = F.trim(F.col(raw))
        code = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
        t = table.withColumnsRenamed({"_code": f"{out}_code", "description": f"{out}_desc"})
        d = d.withColumn(f"{out}_code", code).join(F.broadcast(t), f"{out}_code", "left")
        d = d.withColumn(out, F.coalesce(F.col(f"{out}_desc"), F.col(raw)))
    return d.select("station_id", "ts", "peak_lst", "present_weather", "past_weather",
                    "thunder", "hail", "duststorm", *keep)


def catalogue_with_weather(catalogue: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on station and the exact UTC minute; unmatched rows keep
    NULL weather."""
    w = weather.select(
        F.col("station_id").alias("_sid"), F.col("ts").alias("_ts"),
        F.col("present_weather").alias("PresentWeatherCode"),
        F.col("past_weather").alias("PastWeatherCode"), "thunder", "hail", "duststorm")
    j = catalogue.join(w, (catalogue["stnNum"] == w["_sid"]) & (catalogue["datetimeUTC"] == w["_ts"]),
                       "left")
    return j.drop("_sid", "_ts")


def weather_crosstabs(cww: DataFrame) -> DataFrame:
    """Storm type against present weather, past weather, thunder, hail and
    dust storm, stacked in one pass (each row is exploded to its five
    fields); NULL values are left out, and so is 'Unclassified' for the two
    weather codes."""
    fields = [("present", "PresentWeatherCode", True), ("past", "PastWeatherCode", True),
              ("thunder", "thunder", False), ("hail", "hail", False),
              ("duststorm", "duststorm", False)]
    cells = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(column).cast("string").alias("value"),
                 F.lit(skip).alias("skip"))
        for name, column, skip in fields
    ])
    stacked = cww.select(F.col("stormType").alias("storm_type"), F.explode(cells).alias("_c")).select(
        "storm_type", "_c.field", "_c.value", "_c.skip")
    stacked = stacked.filter(F.col("value").isNotNull() & ~(
        F.col("skip") & (F.col("storm_type") == F.lit("Unclassified"))))
    return stacked.groupBy("field", "storm_type", "value").agg(F.count(F.lit(1)).alias("events"))
