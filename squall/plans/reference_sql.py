"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each statement reads the input tables as views named after them (``minute_obs``,
``stations``, ...) and returns the same columns, in the same order, as the
Spark query of the same name. The tests run both and compare them; the SQL is
written from the definitions of the results, independently of the Spark
plans, so a mistake in one is unlikely to be repeated in the other.

Shared pieces are common table expressions spliced into each statement."""

from __future__ import annotations

# Offset of local standard time to UTC in minutes, by trimmed upper-cased state.
_OFFSET = """CASE upper(trim(stnState))
    WHEN 'QLD' THEN 600 WHEN 'NSW' THEN 600 WHEN 'VIC' THEN 600 WHEN 'TAS' THEN 600
    WHEN 'SA' THEN 570 WHEN 'NT' THEN 570 WHEN 'WA' THEN 480 WHEN 'ANT' THEN 0 END"""

_TS_LST = """make_timestamp(o.year_lst::BIGINT, o.month_lst::BIGINT, o.day_lst::BIGINT,
    o.hour_lst::BIGINT, o.minute_lst::BIGINT, 0.0)"""

_MEASURES = [
    ("rainfall", "rainq"), ("temp", "tempq"), ("dewpoint", "dewpointq"), ("wetbulb", "wetbulbq"),
    ("windspd", "windspdq"), ("windgust", "windgustq"), ("windmin", "windminq"),
    ("windspdsd", "windspdsdq"), ("winddir", "winddirq"), ("winddirsd", "winddirsdq"),
    ("temp1max", "temp1maxq"), ("temp1min", "temp1minq"), ("mslp", "mslpq"), ("stnp", "stnpq"),
    ("qnh", "qnhq"), ("relhum", "relhumq"), ("visibility", "visibilityq"),
]
_MASKED = ",\n    ".join(f"CASE WHEN {f} = 'Y' THEN {m} END AS {m}" for m, f in _MEASURES)

# Station offsets, then the clean observation table: placed rows, the latest
# receipt per station and local minute, masked values, humidity from the raw
# temperature and dew point.
CLEAN_CTE = f"""st AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id, upper(trim(stnState)) AS state, {_OFFSET} AS off
  FROM stations
),
placed AS (
  SELECT o.*, s.state, s.off, {_TS_LST} AS ts_lst
  FROM minute_obs o JOIN st s ON o.stnNum = s.station_id
  WHERE s.off IS NOT NULL
),
latest AS (
  SELECT * FROM placed
  QUALIFY row_number() OVER (PARTITION BY stnNum, ts_lst ORDER BY received_at DESC) = 1
),
clean AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id, ts_lst - to_minutes(off) AS ts,
    CAST(ts_lst - to_minutes(off) AS DATE) AS date, ts_lst, state,
    {_MASKED},
    100.0::DOUBLE * (6.112 * exp(17.67 * dewpoint / (dewpoint + 243.5)))
      / (6.112 * exp(17.67 * temp / (temp + 243.5))) AS rh,
    source_file, received_at
  FROM latest
)"""

_CLEAN_COLUMNS = ("station_id, ts, date, ts_lst, state, "
                  + ", ".join(m for m, _ in _MEASURES) + ", rh, source_file")

PEAKS_CTE = """peaks AS (
  SELECT station_id, date, ts, ts_lst, windgust, windspd, winddir, temp, dewpoint, rh, mslp,
    stnp, rainfall
  FROM clean WHERE windgust IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY windgust DESC, ts ASC) = 1
)"""


def _angle(a: str, b: str) -> str:
    """Smallest angle between two bearings, 0 to 180."""
    return (f"(least(((({a}) - ({b})) % 360 + 360) % 360, "
            f"((({b}) - ({a})) % 360 + 360) % 360) + 0.0)")


def _series_cte(threshold: float, hq_only: bool = False) -> str:
    hq = ("AND p.station_id IN (SELECT CAST(stnNum AS INTEGER) FROM hq_stations)"
          if hq_only else "")
    gate = " AND ".join(
        f"100.0::DOUBLE * sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) OVER e <= 20.0 * count(*) OVER e"
        for c in ("windgust", "temp", "stnp", "winddir", "dewpoint"))
    return f"""win AS (
  SELECT p.station_id, p.date, CAST(date_diff('minute', p.ts, c.ts) AS INTEGER) AS tdiff, c.ts,
    c.windgust, c.temp, c.windspd, c.winddir, c.stnp, c.rainfall, c.rh, c.dewpoint
  FROM peaks p JOIN clean c
    ON c.station_id = p.station_id
   AND c.ts BETWEEN p.ts - INTERVAL 60 MINUTE AND p.ts + INTERVAL 60 MINUTE
  WHERE p.windgust > {threshold} {hq}
),
gated AS (
  SELECT *, -windspd * sin(radians(winddir)) AS u, -windspd * cos(radians(winddir)) AS v
  FROM win
  WINDOW e AS (PARTITION BY station_id, date)
  QUALIFY {gate}
),
series AS (
  SELECT station_id, date, tdiff, ts, windgust, temp, temp - avg(temp) OVER e AS tempanom,
    windspd, winddir, {_angle("winddir", "first_value(winddir) OVER r")} AS windchange,
    u, v, u - avg(u) OVER e AS uanom, v - avg(v) OVER e AS vanom,
    stnp, stnp - avg(stnp) OVER e AS stnpanom, rainfall, rh, dewpoint,
    dewpoint - avg(dewpoint) OVER e AS dpanom
  FROM gated
  WINDOW e AS (PARTITION BY station_id, date),
         r AS (PARTITION BY station_id, date ORDER BY tdiff RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""


_SERIES_COLUMNS = ("station_id, date, tdiff, ts, windgust, temp, tempanom, windspd, winddir, "
                   "windchange, u, v, uanom, vanom, stnp, stnpanom, rainfall, rh, dewpoint, dpanom")

_FILLED = ["windgust", "tempanom", "stnpanom", "dpanom", "windspd", "uanom", "vanom"]


def _fill(c: str) -> str:
    """Linear fill in tdiff between the nearest values on each side; the
    nearest value at the ends."""
    back = "(PARTITION BY station_id, date ORDER BY tdiff ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    fwd = "(PARTITION BY station_id, date ORDER BY tdiff ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    pv = f"last_value({c} IGNORE NULLS) OVER {back}"
    pt = f"last_value(CASE WHEN {c} IS NOT NULL THEN tdiff END IGNORE NULLS) OVER {back}"
    nv = f"first_value({c} IGNORE NULLS) OVER {fwd}"
    nt = f"first_value(CASE WHEN {c} IS NOT NULL THEN tdiff END IGNORE NULLS) OVER {fwd}"
    return (f"coalesce({c}, CASE WHEN {pv} IS NULL THEN {nv} WHEN {nv} IS NULL THEN {pv} "
            f"ELSE {pv} + ({nv} - {pv}) * CAST(tdiff - {pt} AS DOUBLE) / ({nt} - {pt}) END) AS {c}")


_COMPLETE_CTE = """full_events AS (
  SELECT * FROM series
  WINDOW e AS (PARTITION BY station_id, date)
  QUALIFY count(*) OVER e = 121 AND """ + " AND ".join(
    f"count({c}) OVER e > 0" for c in _FILLED) + """
),
complete AS (
  SELECT station_id, date, tdiff,
    """ + ",\n    ".join(_fill(c) for c in _FILLED) + """
  FROM full_events
)"""

_CLASSES = ["Synoptic storm", "Synoptic front", "Storm-burst", "Thunderstorm", "Front up",
            "Front down", "Spike", "Unclassified"]
_CLASS_VALUES = ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_CLASSES))

_LABELS_CTE = """labels AS (
  SELECT DISTINCT CAST(stnNum AS INTEGER) AS station_id, date, stormType AS storm_type
  FROM storm_labels
)"""

_RATIO_CTE = """ratios AS (
  SELECT p.station_id, p.date, p.ts, p.windgust,
    avg(CASE WHEN c.ts <= p.ts THEN c.windgust END) AS v1,
    avg(CASE WHEN c.ts >= p.ts THEN c.windgust END) AS v2
  FROM peaks p JOIN clean c
    ON c.station_id = p.station_id
   AND c.ts BETWEEN p.ts - INTERVAL 120 MINUTE AND p.ts + INTERVAL 120 MINUTE
  GROUP BY p.station_id, p.date, p.ts, p.windgust
),
ratio_classes AS (
  SELECT station_id, date, ts, windgust, v1, v2,
    windgust / NULLIF(v1, 0) AS r1, windgust / NULLIF(v2, 0) AS r2,
    CASE WHEN windgust / NULLIF(v1, 0) < 2 AND windgust / NULLIF(v2, 0) < 2
         THEN 'synoptic' ELSE 'convective' END AS category
  FROM ratios
)"""


CLEAN_OBSERVATIONS = f"""WITH {CLEAN_CTE}
SELECT {_CLEAN_COLUMNS} FROM clean"""

OBSERVATION_REJECTS = f"""WITH st AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id, {_OFFSET} AS off FROM stations
)
SELECT o.stnNum, {_TS_LST} AS ts_lst, o.source_file,
  CASE WHEN s.station_id IS NULL THEN 'unknown_station' ELSE 'unknown_state' END AS reason
FROM minute_obs o LEFT JOIN st s ON o.stnNum = s.station_id
WHERE s.station_id IS NULL OR s.off IS NULL"""

MERGE_LATE_FILES = f"""WITH {CLEAN_CTE}
SELECT station_id, ts, windgust, temp, received_at,
  received_at > TIMESTAMP '2010-01-01 00:00:00' AS merged
FROM clean"""

UNPROCESSED_FILES = """WITH d AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS name FROM deliveries
)
SELECT source_file, md5, CAST(regexp_extract(name, '^HD01D_Data_([0-9]{6})', 1) AS INTEGER) AS station_id,
  size_bytes, delivered_at
FROM d
WHERE size_bytes > 0 AND regexp_matches(name, '^HD01D_Data_[0-9]{6}')
  AND NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.source_file = d.source_file AND l.md5 = d.md5)"""

SOURCE_LINEAGE = f"""WITH f AS (
  SELECT o.source_file, CAST(min(o.stnNum) AS INTEGER) AS station_id, count(*) AS n_rows,
    min({_TS_LST}) AS first_lst, max({_TS_LST}) AS last_lst
  FROM minute_obs o GROUP BY o.source_file
)
SELECT f.source_file, f.station_id, f.n_rows, f.first_lst, f.last_lst, d.md5, d.delivered_at
FROM f LEFT JOIN deliveries d ON d.source_file = f.source_file"""

STATION_REGISTER = f"""SELECT CAST(stnNum AS BIGINT) AS station_id, trim(stnName) AS name,
  upper(trim(stnState)) AS state, CAST(stnLat AS DOUBLE) AS lat, CAST(stnLon AS DOUBLE) AS lon,
  CAST(stnElev AS DOUBLE) AS elevation, CAST(stnDataStartYear AS INTEGER) AS start_year,
  CAST(stnDataEndYear AS INTEGER) AS end_year,
  CAST(stnDataEndYear - stnDataStartYear + 1 AS INTEGER) AS record_years,
  CAST({_OFFSET} AS INTEGER) AS utc_offset_min,
  coalesce(length(trim(stnClose)) > 0, false) AS closed,
  CAST(pctComplete AS DOUBLE) AS pct_complete, CAST(pctY AS DOUBLE) AS pct_y
FROM stations"""

STATION_COMPLETENESS = f"""WITH {CLEAN_CTE},
days AS (
  SELECT station_id, CAST(ts_lst AS DATE) AS d, count(*) AS minutes,
    count(windgust) AS gust_good, count(temp) AS temp_good
  FROM clean GROUP BY station_id, CAST(ts_lst AS DATE)
)
SELECT station_id, CAST(year(d) AS INTEGER) AS year, count(*) AS days,
  CAST(sum(minutes) AS BIGINT) AS minutes,
  100.0::DOUBLE * sum(minutes) / (1440.0 * count(*)) AS pct_complete,
  100.0::DOUBLE * sum(gust_good) / sum(minutes) AS pct_gust_good,
  100.0::DOUBLE * sum(temp_good) / sum(minutes) AS pct_temp_good
FROM days GROUP BY station_id, year(d)"""

DAILY_NETWORK_STATION_LIST = """WITH g AS (
  SELECT stnNum, count(DISTINCT CASE WHEN windgust IS NOT NULL THEN [YYYY, MM, DD] END) AS gust_days
  FROM daily_reports GROUP BY stnNum
)
SELECT CAST(g.stnNum AS INTEGER) AS station_id, CAST(g.gust_days AS BIGINT) AS gust_days,
  g.gust_days >= 1825 AS listed, g.gust_days >= 3650 AS long_record,
  trim(s.stnName) AS name, s.stnLat AS lat, s.stnLon AS lon, s.stnElev AS elevation
FROM g LEFT JOIN stations s ON s.stnNum = g.stnNum"""

HQ_STATION_SELECTION = """SELECT CAST(h.stnNum AS BIGINT) AS station_id, trim(s.stnName) AS name,
  upper(trim(s.stnState)) AS state, s.stnLat AS lat, s.stnLon AS lon,
  CAST(h.stnDataEnd - h.stnDataSta + 1 AS INTEGER) AS record_years,
  h.pctComplet AS pct_complete, h.pctY AS pct_y
FROM hq_stations h JOIN stations s ON s.stnNum = h.stnNum"""

DAILY_PEAKS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE}
SELECT * FROM peaks"""

DAILY_STATISTICS = f"""WITH {CLEAN_CTE}
SELECT station_id, date,
  avg(windgust) AS windgust_mean, stddev_samp(windgust) AS windgust_std, max(windgust) AS windgust_max,
  avg(windspd) AS windspd_mean, stddev_samp(windspd) AS windspd_std, max(windspd) AS windspd_max,
  avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
  max(temp1max) AS temp1max_max, min(temp1min) AS temp1min_min,
  avg(dewpoint) AS dewpoint_mean, max(dewpoint) AS dewpoint_max
FROM clean GROUP BY station_id, date"""

GUST_RATIO_CLASSES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_RATIO_CTE}
SELECT * FROM ratio_classes"""

FEATURES_CTE = f"""fwin AS (
  SELECT p.station_id, p.date, p.ts AS peak_ts, p.windgust AS peak_gust,
    CAST(date_diff('minute', p.ts, c.ts) AS INTEGER) AS tdiff,
    c.windgust, c.temp, c.stnp, c.winddir, c.rainfall
  FROM peaks p JOIN clean c
    ON c.station_id = p.station_id
   AND c.ts BETWEEN p.ts - INTERVAL 60 MINUTE AND p.ts + INTERVAL 60 MINUTE
),
froll AS (
  SELECT *, first_value(temp) OVER r AS temp_f, first_value(stnp) OVER r AS stnp_f,
    first_value(winddir) OVER r AS dir_f
  FROM fwin
  WINDOW r AS (PARTITION BY station_id, date ORDER BY tdiff RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT station_id, date, peak_ts AS ts, peak_gust AS windgust,
    peak_gust / NULLIF(avg(windgust), 0) AS gustratio,
    avg(CASE WHEN tdiff <= 0 THEN temp END) AS pretemp,
    avg(CASE WHEN tdiff >= 0 THEN temp END) AS posttemp,
    max(temp - temp_f) AS temprise, min(temp - temp_f) AS tempdrop,
    max({_angle("winddir", "dir_f")}) AS dirrate,
    min(stnp - stnp_f) AS prsdrop, max(stnp - stnp_f) AS prsrise,
    peak_gust / NULLIF(list_avg(list_slice(list_sort(
      list(windgust) FILTER (WHERE windgust IS NOT NULL), 'DESC'), 2, 11)), 0) AS emergence,
    coalesce(sum(CASE WHEN tdiff <= 0 THEN rainfall END), 0.0::DOUBLE) AS prerain,
    coalesce(sum(CASE WHEN tdiff >= 0 THEN rainfall END), 0.0::DOUBLE) AS postrain
  FROM froll GROUP BY station_id, date, peak_ts, peak_gust
)"""

DAILY_PEAK_FEATURES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{FEATURES_CTE}
SELECT * FROM features"""

EVENT_QUALITY_GATE = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
g AS (
  SELECT p.station_id, p.date, count(*) AS n_rows,
    100.0::DOUBLE * sum(CASE WHEN c.windgust IS NULL THEN 1 ELSE 0 END) / count(*) AS pct_missing_windgust,
    100.0::DOUBLE * sum(CASE WHEN c.temp IS NULL THEN 1 ELSE 0 END) / count(*) AS pct_missing_temp,
    100.0::DOUBLE * sum(CASE WHEN c.stnp IS NULL THEN 1 ELSE 0 END) / count(*) AS pct_missing_stnp,
    100.0::DOUBLE * sum(CASE WHEN c.winddir IS NULL THEN 1 ELSE 0 END) / count(*) AS pct_missing_winddir,
    100.0::DOUBLE * sum(CASE WHEN c.dewpoint IS NULL THEN 1 ELSE 0 END) / count(*) AS pct_missing_dewpoint
  FROM peaks p JOIN clean c
    ON c.station_id = p.station_id
   AND c.ts BETWEEN p.ts - INTERVAL 60 MINUTE AND p.ts + INTERVAL 60 MINUTE
  WHERE p.windgust > 60
  GROUP BY p.station_id, p.date
)
SELECT *, pct_missing_windgust <= 20 AND pct_missing_temp <= 20 AND pct_missing_stnp <= 20
  AND pct_missing_winddir <= 20 AND pct_missing_dewpoint <= 20 AS accepted
FROM g"""

EVENT_SERIES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)}
SELECT {_SERIES_COLUMNS} FROM series"""

TRAINING_EVENT_SERIES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(90, hq_only=True)}
SELECT {_SERIES_COLUMNS} FROM series"""

EVENTS_PER_STATION = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)}
SELECT station_id, count(DISTINCT date) AS events, count(*) AS rows,
  min(date) AS first_date, max(date) AS last_date
FROM series GROUP BY station_id"""

COMPLETE_EVENTS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
{_COMPLETE_CTE}
SELECT * FROM complete"""

EVENT_TENSORS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
{_COMPLETE_CTE}
SELECT station_id, date,
  [list(windgust ORDER BY tdiff), list(tempanom ORDER BY tdiff),
   list(stnpanom ORDER BY tdiff), list(dpanom ORDER BY tdiff)] AS channels
FROM complete GROUP BY station_id, date"""

INCOMPLETE_EVENTS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
ev AS (
  SELECT station_id, date, count(*) AS n_rows,
    """ + ",\n    ".join(f"count({c}) AS n_{c}" for c in _FILLED) + """
  FROM series GROUP BY station_id, date
)
SELECT station_id, date, n_rows,
  CASE WHEN n_rows <> 121 THEN 'short'
       ELSE 'channel all null: ' || concat_ws(',', """ + ", ".join(
    f"CASE WHEN n_{c} = 0 THEN '{c}' END" for c in _FILLED) + """) END AS reason
FROM ev
WHERE n_rows <> 121 OR """ + " OR ".join(f"n_{c} = 0" for c in _FILLED)

LABELLED_TRAINING_SET = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
{_COMPLETE_CTE},
{_LABELS_CTE}
SELECT l.station_id, l.date, l.storm_type FROM labels l
WHERE EXISTS (SELECT 1 FROM complete c WHERE c.station_id = l.station_id AND c.date = l.date)"""

SPIKE_REVIEW_SET = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
{_LABELS_CTE}
SELECT s.station_id, s.date, s.tdiff, s.windgust, s.tempanom, s.stnpanom, s.dpanom, s.windspd,
  s.winddir, s.rainfall
FROM series s
WHERE EXISTS (SELECT 1 FROM labels l WHERE l.station_id = s.station_id AND l.date = s.date
              AND l.storm_type = 'Spike')"""

MEAN_PROFILES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_series_cte(60)},
{_LABELS_CTE}
SELECT l.storm_type, s.tdiff, count(*) AS events, avg(s.windgust) AS windgust,
  avg(s.tempanom) AS tempanom, avg(s.stnpanom) AS stnpanom, avg(s.dpanom) AS dpanom,
  avg(s.windspd) AS windspd, avg(s.rainfall) AS rainfall
FROM series s JOIN labels l ON l.station_id = s.station_id AND l.date = s.date
GROUP BY l.storm_type, s.tdiff"""

COMPARE_SCHEMES = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{_RATIO_CTE},
{_LABELS_CTE}
SELECT l.storm_type, r.category, count(*) AS events
FROM labels l JOIN ratio_classes r ON r.station_id = l.station_id AND r.date = l.date
GROUP BY l.storm_type, r.category"""

CLASS_COUNTS = f"""WITH ev AS (SELECT DISTINCT stnNum, date, stormType FROM storm_labels),
classes AS (SELECT * FROM (VALUES {_CLASS_VALUES}) t(ordinal, storm_type)),
counts AS (SELECT stormType, count(*) AS events FROM ev GROUP BY stormType),
total AS (SELECT count(*) AS n FROM ev)
SELECT CAST(c.ordinal AS INTEGER) AS ordinal, c.storm_type,
  CAST(coalesce(k.events, 0) AS BIGINT) AS events,
  CAST(coalesce(k.events, 0) AS DOUBLE) / NULLIF(t.n, 0) AS share
FROM classes c LEFT JOIN counts k ON k.stormType = c.storm_type, total t
ORDER BY c.ordinal"""

RECORD_LENGTH_HISTOGRAM = """WITH v AS (
  SELECT 'record_years' AS measure, CAST(stnDataEndYear - stnDataStartYear + 1 AS DOUBLE) AS v FROM stations
  UNION ALL
  SELECT 'pct_complete', CAST(pctComplete AS DOUBLE) FROM stations
),
b AS (
  SELECT measure,
    CASE WHEN measure = 'pct_complete' AND v = 100 THEN 95.0 ELSE floor(v / 5) * 5 END AS bin_low
  FROM v WHERE v IS NOT NULL
)
SELECT measure, CAST(bin_low AS DOUBLE) AS bin_low, CAST(bin_low + 5 AS DOUBLE) AS bin_high,
  count(*) AS stations
FROM b GROUP BY measure, bin_low"""

DECODED_DAILY_WEATHER = f"""WITH st AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id, {_OFFSET} AS off FROM stations
),
d AS (
  SELECT r.*, s.off, CAST(substr(gusttime, 1, 2) AS INTEGER) AS h,
    CAST(substr(gusttime, 3, 2) AS INTEGER) AS m
  FROM daily_reports r JOIN st s ON r.stnNum = s.station_id
  WHERE s.off IS NOT NULL AND regexp_full_match(gusttime, '([01][0-9]|2[0-3])[0-5][0-9]')
),
p AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id,
    make_timestamp(YYYY::BIGINT, MM::BIGINT, DD::BIGINT, h::BIGINT, m::BIGINT, 0.0) AS peak_lst, off,
    [PresentWx00, PresentWx03, PresentWx06, PresentWx09, PresentWx12, PresentWx15, PresentWx18,
     PresentWx21][least(7, (h + 1) // 3) + 1] AS pres,
    [PastWx00, PastWx03, PastWx06, PastWx09, PastWx12, PastWx15, PastWx18,
     PastWx21][((h // 3) + 1) % 8 + 1] AS past,
    thunder, hail, duststorm
  FROM d
),
codes AS (SELECT CAST(code AS INTEGER) AS code, description FROM weather_codes)
SELECT p.station_id, p.peak_lst - to_minutes(p.off) AS ts, p.peak_lst,
  coalesce(c1.description, p.pres) AS present_weather,
  coalesce(c2.description, p.past) AS past_weather, p.thunder, p.hail, p.duststorm
FROM p
LEFT JOIN codes c1 ON c1.code = CASE WHEN regexp_full_match(trim(p.pres), '[+-]?[0-9]+')
                                     THEN TRY_CAST(trim(p.pres) AS INTEGER) END
LEFT JOIN codes c2 ON c2.code = CASE WHEN regexp_full_match(trim(p.past), '[+-]?[0-9]+')
                                     THEN TRY_CAST(trim(p.past) AS INTEGER) END"""

DAILY_PEAK_GUSTS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE}
SELECT station_id, date, ts, windgust FROM peaks"""

STORM_ALERTS = f"""WITH {CLEAN_CTE}
SELECT station_id, date, min(ts) AS first_ts, arg_min(windgust, ts) AS first_gust,
  max(windgust) AS max_gust, count(*) AS minutes_over
FROM clean WHERE windgust > 90 GROUP BY station_id, date"""


# ---------------------------------------------------------------- over a class table
# The catalogue and the climatology are exact given a class table
# (station_id, date, storm_type). The statements below take the distinct
# hand labels as that table, which is how the library builds them with
# ``class_source="labels"``.

_SNAKE = [c.lower().replace(" ", "_").replace("-", "_") for c in _CLASSES]
_CONVECTIVE = ["Thunderstorm", "Front up", "Front down"]
_NON_CONVECTIVE = ["Synoptic storm", "Synoptic front", "Storm-burst"]


def _in(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


CLASSIFIED_CTE = f"""cp AS (
  SELECT l.station_id, l.date, f.ts, f.windgust, f.gustratio,
    CASE WHEN f.windgust > 150 AND f.gustratio > 9 AND l.storm_type <> 'Spike'
         THEN 'Unclassified' ELSE l.storm_type END AS storm_type
  FROM labels l JOIN features f ON f.station_id = l.station_id AND f.date = l.date
),
classified AS (
  SELECT station_id, date, ts, windgust, gustratio, storm_type,
    CASE WHEN storm_type IN ({_in(_CONVECTIVE)}) THEN 'convective'
         WHEN storm_type IN ({_in(_NON_CONVECTIVE)}) THEN 'non-convective' END AS storm_group,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
         WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season
  FROM cp
)"""

_CLASS_COUNT_CTE = """counts AS (
  SELECT station_id, """ + ",\n    ".join(
    f"count(*) FILTER (WHERE storm_type = '{c}') AS {n}" for c, n in zip(_CLASSES, _SNAKE)) + """
  FROM labels GROUP BY station_id
),
rates AS (
  SELECT c.station_id, s.stnLon AS lon, s.stnLat AS lat,
    CAST(s.stnDataEndYear - s.stnDataStartYear + 1 AS INTEGER) AS record_years,
    """ + " + ".join(_SNAKE[3:6]) + """ AS convective,
    """ + " + ".join(_SNAKE[0:3]) + """ AS non_convective,
    """ + " + ".join(_SNAKE) + """ AS storm_count
  FROM counts c JOIN stations s ON s.stnNum = c.station_id
)"""

_CATALOGUE_SELECT = """SELECT p.ts AS datetimeUTC, p.ts_lst AS datetimeLST, p.station_id AS stnNum, p.windgust,
  p.windspd AS windspeed, p.winddir, p.temp AS temperature, p.dewpoint,
  f.prerain AS rainfallPre, f.postrain AS rainfallPost, f.pretemp AS tempPre, f.posttemp AS tempPost,
  p.mslp AS meanSLP, p.stnp AS stnPressure, f.gustratio AS gustRatio, f.emergence,
  l.storm_type AS stormType, r.category
FROM peaks p
JOIN features f ON f.station_id = p.station_id AND f.date = p.date
JOIN ratio_classes r ON r.station_id = p.station_id AND r.date = p.date
JOIN labels l ON l.station_id = p.station_id AND l.date = p.date"""

_WEATHER_CTE = """wst AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id, """ + _OFFSET + """ AS off FROM stations
),
wd AS (
  SELECT r.*, s.off, CAST(substr(gusttime, 1, 2) AS INTEGER) AS h,
    CAST(substr(gusttime, 3, 2) AS INTEGER) AS m
  FROM daily_reports r JOIN wst s ON r.stnNum = s.station_id
  WHERE s.off IS NOT NULL AND regexp_full_match(gusttime, '([01][0-9]|2[0-3])[0-5][0-9]')
),
wp AS (
  SELECT CAST(stnNum AS INTEGER) AS station_id,
    make_timestamp(YYYY::BIGINT, MM::BIGINT, DD::BIGINT, h::BIGINT, m::BIGINT, 0.0) AS peak_lst, off,
    [PresentWx00, PresentWx03, PresentWx06, PresentWx09, PresentWx12, PresentWx15, PresentWx18,
     PresentWx21][least(7, (h + 1) // 3) + 1] AS pres,
    [PastWx00, PastWx03, PastWx06, PastWx09, PastWx12, PastWx15, PastWx18,
     PastWx21][((h // 3) + 1) % 8 + 1] AS past,
    thunder, hail, duststorm
  FROM wd
),
codes AS (SELECT CAST(code AS INTEGER) AS code, description FROM weather_codes),
weather AS (
  SELECT wp.station_id, wp.peak_lst - to_minutes(wp.off) AS ts,
    coalesce(c1.description, wp.pres) AS present_weather,
    coalesce(c2.description, wp.past) AS past_weather, wp.thunder, wp.hail, wp.duststorm
  FROM wp
  LEFT JOIN codes c1 ON c1.code = CASE WHEN regexp_full_match(trim(wp.pres), '[+-]?[0-9]+')
                                       THEN TRY_CAST(trim(wp.pres) AS INTEGER) END
  LEFT JOIN codes c2 ON c2.code = CASE WHEN regexp_full_match(trim(wp.past), '[+-]?[0-9]+')
                                       THEN TRY_CAST(trim(wp.past) AS INTEGER) END
),
catalogue AS (
""" + _CATALOGUE_SELECT + """
),
cww AS (
  SELECT c.*, w.present_weather AS PresentWeatherCode, w.past_weather AS PastWeatherCode,
    w.thunder, w.hail, w.duststorm
  FROM catalogue c LEFT JOIN weather w ON w.station_id = c.stnNum AND w.ts = c.datetimeUTC
)"""

_BASE = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{FEATURES_CTE},
{_LABELS_CTE}"""

STORM_CATALOGUE_OVER_LABELS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{FEATURES_CTE},
{_RATIO_CTE},
{_LABELS_CTE}
{_CATALOGUE_SELECT}"""

CATALOGUE_WITH_WEATHER_OVER_LABELS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{FEATURES_CTE},
{_RATIO_CTE},
{_LABELS_CTE},
{_WEATHER_CTE}
SELECT * FROM cww"""

WEATHER_CROSSTABS_OVER_LABELS = f"""WITH {CLEAN_CTE},
{PEAKS_CTE},
{FEATURES_CTE},
{_RATIO_CTE},
{_LABELS_CTE},
{_WEATHER_CTE},
cells AS (
  SELECT 'present' AS field, stormType AS storm_type, PresentWeatherCode AS value FROM cww
  WHERE stormType <> 'Unclassified'
  UNION ALL SELECT 'past', stormType, PastWeatherCode FROM cww WHERE stormType <> 'Unclassified'
  UNION ALL SELECT 'thunder', stormType, thunder FROM cww
  UNION ALL SELECT 'hail', stormType, hail FROM cww
  UNION ALL SELECT 'duststorm', stormType, duststorm FROM cww
)
SELECT field, storm_type, value, count(*) AS events FROM cells WHERE value IS NOT NULL
GROUP BY field, storm_type, value"""

CLASSIFIED_PEAKS_OVER_LABELS = f"""{_BASE},
{CLASSIFIED_CTE}
SELECT * FROM classified"""

GUST_QUANTILES_OVER_LABELS = f"""{_BASE},
{CLASSIFIED_CTE},
g AS (SELECT storm_type, windgust FROM classified WHERE storm_group IS NOT NULL)
SELECT storm_type, count(*) AS n, quantile_cont(windgust, 0.5) AS p50, quantile_cont(windgust, 0.99) AS p99
FROM g GROUP BY storm_type
UNION ALL
SELECT 'All', count(*), quantile_cont(windgust, 0.5), quantile_cont(windgust, 0.99) FROM g"""

SEASONAL_COUNTS_OVER_LABELS = f"""{_BASE},
{CLASSIFIED_CTE}
SELECT storm_type, season, count(*) AS events FROM classified WHERE storm_group IS NOT NULL
GROUP BY storm_type, season"""

GUST_HISTOGRAM_OVER_LABELS = f"""{_BASE},
{CLASSIFIED_CTE},
g AS (SELECT storm_group, windgust FROM classified
      WHERE storm_group IS NOT NULL AND windgust BETWEEN 60 AND 197.5),
tot AS (SELECT storm_group, count(*) AS n FROM g GROUP BY storm_group),
bins AS (SELECT range AS bin FROM range(55)),
cnt AS (SELECT storm_group, CAST(least(floor((windgust - 60) / 2.5), 54) AS BIGINT) AS bin, count(*) AS c
        FROM g GROUP BY ALL)
SELECT t.storm_group, CAST(60 + 2.5 * b.bin AS DOUBLE) AS bin_low,
  CAST(62.5 + 2.5 * b.bin AS DOUBLE) AS bin_high, coalesce(c.c, 0) AS count,
  CAST(coalesce(c.c, 0) AS DOUBLE) / (t.n * 2.5) AS density
FROM tot t CROSS JOIN bins b
LEFT JOIN cnt c ON c.storm_group = t.storm_group AND c.bin = b.bin"""

GUST_DENSITY_OVER_LABELS = f"""{_BASE},
{CLASSIFIED_CTE},
g AS (SELECT storm_type, windgust FROM classified WHERE storm_group IS NOT NULL),
bw AS (
  SELECT storm_type, count(*) AS n, stddev_samp(windgust) AS s,
    quantile_cont(windgust, 0.75) - quantile_cont(windgust, 0.25) AS iqr
  FROM g GROUP BY storm_type
),
h AS (
  SELECT storm_type, n,
    1.059 * (CASE WHEN iqr = 0 THEN s ELSE least(s, iqr / 1.349) END) * pow(n, -0.2) AS bandwidth
  FROM bw WHERE n >= 2
),
grid AS (SELECT range AS x FROM range(60, 201))
SELECT h.storm_type, CAST(grid.x AS INTEGER) AS x, h.n, h.bandwidth,
  sum(exp(-0.5 * pow((grid.x - g.windgust) / h.bandwidth, 2))) / sqrt(2 * pi()) / (h.n * h.bandwidth) AS density
FROM h JOIN g ON g.storm_type = h.storm_type CROSS JOIN grid
WHERE h.bandwidth > 0
GROUP BY h.storm_type, grid.x, h.n, h.bandwidth"""

STATION_CLASS_COUNTS_OVER_LABELS = f"""WITH {_LABELS_CTE},
{_CLASS_COUNT_CTE}
SELECT * FROM counts"""

STATION_STORM_RATES_OVER_LABELS = f"""WITH {_LABELS_CTE},
{_CLASS_COUNT_CTE}
SELECT station_id, lon, lat, record_years, convective, non_convective, storm_count,
  CAST(convective AS DOUBLE) / NULLIF(record_years, 0) AS convective_rate,
  CAST(non_convective AS DOUBLE) / NULLIF(record_years, 0) AS non_convective_rate
FROM rates"""

STATION_STORM_SHARES_OVER_LABELS = f"""WITH {_LABELS_CTE},
{_CLASS_COUNT_CTE},
shares AS (
  SELECT r.station_id, """ + ",\n    ".join(
    f"CAST(c.{n} AS DOUBLE) / NULLIF(r.storm_count, 0) AS share_{n}" for n in _SNAKE) + """,
    CAST(r.convective AS DOUBLE) / NULLIF(r.storm_count, 0) AS share_convective,
    CAST(r.non_convective AS DOUBLE) / NULLIF(r.storm_count, 0) AS share_non_convective
  FROM rates r JOIN counts c ON c.station_id = r.station_id
)
SELECT * FROM shares"""

_BREAKS = ", ".join(f"{i / 7!r}::DOUBLE" for i in range(1, 7))

MAP_QUANTILE_CLASSES_OVER_LABELS = f"""WITH {_LABELS_CTE},
{_CLASS_COUNT_CTE},
v AS (
  SELECT r.station_id, CAST(r.convective AS DOUBLE) / NULLIF(r.storm_count, 0) AS share_convective
  FROM rates r
),
vals AS (SELECT * FROM v WHERE share_convective IS NOT NULL),
b AS (SELECT quantile_cont(share_convective, [{_BREAKS}]) AS br FROM vals),
k AS (
  SELECT vals.station_id, vals.share_convective,
    CAST(1 + len(list_filter(b.br, lambda x: x < vals.share_convective)) AS INTEGER) AS map_class, b.br
  FROM vals, b
)
SELECT station_id, share_convective, map_class,
  CASE WHEN map_class > 1 THEN br[map_class - 1] END AS lower,
  CASE WHEN map_class < 7 THEN br[map_class] END AS upper
FROM k"""


def reference_sql_over_labels() -> dict[str, str]:
    """Reference SQL of the class-table queries, with the distinct hand
    labels as the class table."""
    return {
        "storm_catalogue": STORM_CATALOGUE_OVER_LABELS,
        "catalogue_with_weather": CATALOGUE_WITH_WEATHER_OVER_LABELS,
        "weather_crosstabs": WEATHER_CROSSTABS_OVER_LABELS,
        "classified_peaks": CLASSIFIED_PEAKS_OVER_LABELS,
        "gust_quantiles": GUST_QUANTILES_OVER_LABELS,
        "seasonal_counts": SEASONAL_COUNTS_OVER_LABELS,
        "gust_histogram": GUST_HISTOGRAM_OVER_LABELS,
        "gust_density": GUST_DENSITY_OVER_LABELS,
        "station_class_counts": STATION_CLASS_COUNTS_OVER_LABELS,
        "station_storm_rates": STATION_STORM_RATES_OVER_LABELS,
        "station_storm_shares": STATION_STORM_SHARES_OVER_LABELS,
        "map_quantile_classes": MAP_QUANTILE_CLASSES_OVER_LABELS,
    }


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "clean_observations": CLEAN_OBSERVATIONS,
        "observation_rejects": OBSERVATION_REJECTS,
        "merge_late_files": MERGE_LATE_FILES,
        "unprocessed_files": UNPROCESSED_FILES,
        "source_lineage": SOURCE_LINEAGE,
        "station_register": STATION_REGISTER,
        "station_completeness": STATION_COMPLETENESS,
        "daily_network_station_list": DAILY_NETWORK_STATION_LIST,
        "hq_station_selection": HQ_STATION_SELECTION,
        "daily_peaks": DAILY_PEAKS,
        "daily_statistics": DAILY_STATISTICS,
        "gust_ratio_classes": GUST_RATIO_CLASSES,
        "daily_peak_features": DAILY_PEAK_FEATURES,
        "event_quality_gate": EVENT_QUALITY_GATE,
        "event_series": EVENT_SERIES,
        "training_event_series": TRAINING_EVENT_SERIES,
        "events_per_station": EVENTS_PER_STATION,
        "complete_events": COMPLETE_EVENTS,
        "event_tensors": EVENT_TENSORS,
        "incomplete_events": INCOMPLETE_EVENTS,
        "labelled_training_set": LABELLED_TRAINING_SET,
        "spike_review_set": SPIKE_REVIEW_SET,
        "mean_profiles": MEAN_PROFILES,
        "compare_schemes": COMPARE_SCHEMES,
        "class_counts": CLASS_COUNTS,
        "record_length_histogram": RECORD_LENGTH_HISTOGRAM,
        "decoded_daily_weather": DECODED_DAILY_WEATHER,
    }
