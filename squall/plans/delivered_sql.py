"""DuckDB reference SQL for the jobs over delivered text files, written from the
layout of the files and the definitions of the results."""

from __future__ import annotations

from squall.plans.reference_sql import _CLEAN_COLUMNS, CLEAN_CTE, DECODED_DAILY_WEATHER

_NAME = "regexp_extract(source_file, '([^/]*)$', 1)"
_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"

_MEASURES = ["rainfall", "temp", "dewpoint", "windspd", "winddir", "windgust", "windmin", "temp1max", "temp1min",
             "mslp", "stnp", "wetbulb", "relhum", "windspdsd", "winddirsd", "visibility", "qnh"]
_DAILY_TEXTS = ["gusttime", "gusttimeq", *[f"{w}Wx{h:02d}" for w in ("Present", "Past") for h in range(0, 24, 3)],
                "thunder", "hail", "duststorm"]


def _flag(measure: str) -> str:
    return "rainq" if measure == "rainfall" else f"{measure}q"


# Lines of the minute and daily files with their fields f and whether they are malformed.
_SPLIT_CTE = f"""split AS (
  SELECT *, {_NAME} AS name,
    CAST(regexp_extract(source_file, 'Data_([0-9]{{6}})[^/]*$', 1) AS INTEGER) AS station,
    list_transform(string_split(line, ','), lambda x: CASE WHEN trim(x) NOT IN ('', '####') THEN trim(x) END) AS f
  FROM raw_lines WHERE line_no > 1 AND regexp_matches({_NAME}, '^(HD01D|DC02D)_Data_[0-9]{{6}}')
),
minute_lines AS (
  SELECT *, coalesce(len(f) <> 48 OR TRY_CAST(f[2] AS INTEGER) IS DISTINCT FROM station
      OR TRY_CAST(concat(f[8], '-', f[9], '-', f[10], ' ', f[11], ':', f[12], ':00') AS TIMESTAMP) IS NULL
      OR len(list_filter([{", ".join(f"f[{13 + 2 * i}]" for i in range(17))}],
                         lambda x: x IS NOT NULL AND NOT regexp_full_match(x, {_NUMBER}))) > 0, true) AS bad
  FROM split WHERE name LIKE 'HD01D%'
),
daily_lines AS (
  SELECT *, coalesce(len(f) <> 37 OR TRY_CAST(f[2] AS INTEGER) IS DISTINCT FROM station
      OR TRY_CAST(concat(f[3], '-', f[4], '-', f[5]) AS DATE) IS NULL
      OR (f[12] IS NOT NULL AND NOT regexp_full_match(f[12], {_NUMBER}))
      OR (f[16] IS NOT NULL AND NOT regexp_full_match(f[16], '([01][0-9]|2[0-3])[0-5][0-9]')), true) AS bad
  FROM split WHERE name LIKE 'DC02D%'
)"""

_STATION_CTE = f"""list_fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                           lambda x: nullif(trim(trim(trim(x), '"')), '')) AS f
  FROM raw_lines WHERE {_NAME} LIKE 'HD01D\\_StnDet%' ESCAPE '\\'
),
station_lines AS (
  SELECT *, coalesce(len(f) <> 22 OR TRY_CAST(f[2] AS INTEGER) IS NULL
      OR len(list_filter([f[7], f[8], f[11], f[16]],
                         lambda x: x IS NOT NULL AND NOT regexp_full_match(x, {_NUMBER}))) > 0
      OR len(list_filter([f[13], f[14], f[15]],
                         lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0, true) AS bad
  FROM list_fields
)"""

# The parsed lines take the place of the minute table; their receipt is the
# whole order in which repeated lines win.
RAW_MINUTE_INGEST = f"""WITH {_SPLIT_CTE},
minute_obs AS (
  SELECT station AS stnNum, {", ".join(f"CAST(f[{8 + i}] AS INTEGER) AS {p}_lst"
                                       for i, p in enumerate(["year", "month", "day", "hour", "minute"]))},
    {", ".join(f"CAST(f[{13 + 2 * i}] AS DOUBLE) AS {m}, f[{14 + 2 * i}] AS {_flag(m)}" for i, m in enumerate(_MEASURES))},
    source_file, row(received_at, source_file, line_no) AS received_at
  FROM minute_lines WHERE NOT bad
),
{CLEAN_CTE}
SELECT {_CLEAN_COLUMNS} FROM clean"""

RAW_STATION_INGEST = f"""WITH {_STATION_CTE}
SELECT source_file, line_no, CAST(f[2] AS INTEGER) AS station_id, f[4] AS name, f[9] AS location, f[10] AS state,
  CAST(f[7] AS DOUBLE) AS lat, CAST(f[8] AS DOUBLE) AS lon, CAST(f[11] AS DOUBLE) AS elevation,
  CAST(f[13] AS INTEGER) AS wmo_index, CAST(f[14] AS INTEGER) AS start_year, CAST(f[15] AS INTEGER) AS end_year,
  CAST(f[16] AS DOUBLE) AS pct_complete
FROM station_lines WHERE NOT bad"""

RAW_DAILY_INGEST = f"""WITH {_SPLIT_CTE},
daily_reports AS (
  SELECT station AS stnNum, CAST(f[3] AS INTEGER) AS YYYY, CAST(f[4] AS INTEGER) AS MM, CAST(f[5] AS INTEGER) AS DD,
    CAST(f[12] AS DOUBLE) AS windgust, {", ".join(f"f[{16 + i}] AS {c}" for i, c in enumerate(_DAILY_TEXTS))}
  FROM daily_lines WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY station, f[3]::INT, f[4]::INT, f[5]::INT
                             ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
),
decoded AS ({DECODED_DAILY_WEATHER})
SELECT w.station_id, CAST(w.peak_lst AS DATE) AS date, w.ts, w.peak_lst, r.windgust, w.present_weather,
  w.past_weather, w.thunder, w.hail, w.duststorm
FROM decoded w JOIN daily_reports r
  ON r.stnNum = w.station_id AND make_date(r.YYYY, r.MM, r.DD) = CAST(w.peak_lst AS DATE)"""

RAW_DELIVERY_REPORT = f"""WITH {_SPLIT_CTE},
{_STATION_CTE},
checked AS (
  SELECT source_file, bad FROM minute_lines UNION ALL SELECT source_file, bad FROM daily_lines
  UNION ALL SELECT source_file, bad FROM station_lines
),
counts AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (NOT bad) AS accepted, count(*) FILTER (bad) AS quarantined
  FROM checked GROUP BY source_file
),
files AS (
  SELECT source_file, {_NAME} AS name, max(received_at) AS received_at, count(*) AS n,
    md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS md5
  FROM raw_lines GROUP BY source_file
),
kinds AS (
  SELECT *, CASE WHEN regexp_matches(name, '^HD01D_Data_[0-9]{{6}}') THEN 'minute'
    WHEN regexp_matches(name, '^DC02D_Data_[0-9]{{6}}') THEN 'daily'
    WHEN starts_with(name, 'HD01D_StnDet') THEN 'stations' ELSE 'other' END AS kind FROM files
)
SELECT source_file, kind, CASE WHEN kind IN ('minute', 'daily') THEN CAST(substr(name, 12, 6) AS INTEGER) END AS station_id,
  received_at, md5, CASE WHEN kind = 'other' THEN n ELSE coalesce(lines, 0) END AS lines,
  coalesce(accepted, 0) AS accepted, coalesce(quarantined, 0) AS quarantined
FROM kinds LEFT JOIN counts USING (source_file)"""

DELIVERED_SQL = {
    "raw_minute_ingest": RAW_MINUTE_INGEST,
    "raw_station_ingest": RAW_STATION_INGEST,
    "raw_daily_ingest": RAW_DAILY_INGEST,
    "raw_delivery_report": RAW_DELIVERY_REPORT,
}
