"""Independent SQL statements of what the batch jobs return, for checking the jobs.

Written for DuckDB over the input tables registered as views under their table names
(crime_raw, stations, weather_summary, store_cells, ...). Each constant is one complete
statement; the shared ``WITH`` chain states the cleaning and join rules once.
"""

from skyblotter.schemas import RAW_INCIDENT_FIELDS

_SMALLINT = (
    "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]*)?') "
    "THEN try_cast(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS SMALLINT) END"
)


def _smallint(c):
    return _SMALLINT.format(c=c)


# Cleaned incidents, station-joined and weather-joined rows, as a WITH chain.
WEATHER_JOINED_WITH = f"""
WITH raw_kept AS (
  SELECT *, regexp_extract(happeddate, '^ *([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1) AS _p
  FROM crime_raw WHERE unuse IS NOT NULL AND happeddate IS NOT NULL
),
cleaned AS (
  SELECT unuse, id, casenumber,
    strftime(try_cast(CASE WHEN _p <> '' THEN printf('%04d-%02d-%02d',
        try_cast(split_part(_p, '/', 3) AS INT), try_cast(split_part(_p, '/', 1) AS INT),
        try_cast(split_part(_p, '/', 2) AS INT)) END AS DATE), '%Y-%m-%d') AS new_happeddate,
    block, iucr, primarytype, description, location, arrest, domestic,
    {_smallint('beat')} AS beat, {_smallint('district')} AS district, {_smallint('ward')} AS ward,
    {_smallint('community')} AS community, {_smallint('fbicode')} AS fbicode,
    xcoordinate, ycoordinate, {_smallint('year')} AS year, updatedate, latitude, longitude, latlong,
    'ORD' AS cityname
  FROM raw_kept
),
with_station AS (
  SELECT CAST(year(CAST(c.new_happeddate AS DATE)) AS INT) AS years,
         CAST(month(CAST(c.new_happeddate AS DATE)) AS INT) AS months,
         CAST(day(CAST(c.new_happeddate AS DATE)) AS INT) AS days,
         c.id, c.casenumber, c.new_happeddate, c.block, c.primarytype, c.description, c.location,
         c.arrest, c.domestic, c.beat, c.district, c.ward, c.community, c.fbicode, c.cityname,
         s.code AS station_code
  FROM cleaned c JOIN stations s ON c.cityname = s.name
),
with_weather AS (
  SELECT t.*, w.meantemperature AS mean_temperature, w.meanvisibility AS mean_visibility,
         w.meanwindspeed AS mean_windspeed, w.fog, w.rain, w.snow, w.hail, w.thunder, w.tornado,
         CASE WHEN w.fog THEN 1 ELSE 0 END AS fog_delay,
         CASE WHEN w.rain THEN 1 ELSE 0 END AS rain_delay,
         CASE WHEN w.snow THEN 1 ELSE 0 END AS snow_delay,
         CASE WHEN w.hail THEN 1 ELSE 0 END AS hail_delay,
         CASE WHEN w.thunder THEN 1 ELSE 0 END AS thunder_delay,
         CASE WHEN w.tornado THEN 1 ELSE 0 END AS tornado_delay,
         CASE WHEN coalesce(w.fog, false) OR coalesce(w.rain, false) OR coalesce(w.snow, false)
                OR coalesce(w.hail, false) OR coalesce(w.thunder, false) OR coalesce(w.tornado, false)
              THEN 0 ELSE 1 END AS clear_delay
  FROM with_station t JOIN weather_summary w
    ON t.years = w.year AND t.months = w.month AND t.days = w.day AND t.station_code = w.station
)
"""

_COUNTER_SELECT = """
  CAST(count(*) AS BIGINT) AS total_crime,
  CAST(sum(fog_delay) AS BIGINT) AS fog_total, CAST(sum(rain_delay) AS BIGINT) AS rain_total,
  CAST(sum(snow_delay) AS BIGINT) AS snow_total, CAST(sum(hail_delay) AS BIGINT) AS hail_total,
  CAST(sum(thunder_delay) AS BIGINT) AS thunder_total,
  CAST(sum(tornado_delay) AS BIGINT) AS tornado_total, CAST(sum(clear_delay) AS BIGINT) AS clear_total
"""

CLEAN_INCIDENT_FILE_SQL = WEATHER_JOINED_WITH + "SELECT * FROM cleaned"

INCIDENTS_WITH_STATION_SQL = WEATHER_JOINED_WITH + "SELECT * FROM with_station"

INCIDENTS_WITH_WEATHER_SQL = WEATHER_JOINED_WITH + "SELECT * FROM with_weather"

MONTHLY_CONDITION_COUNTS_SQL = (
    WEATHER_JOINED_WITH + "SELECT years, months," + _COUNTER_SELECT + "FROM with_weather GROUP BY years, months"
)

YEARLY_CONDITION_COUNTS_SQL = (
    WEATHER_JOINED_WITH + "SELECT years," + _COUNTER_SELECT + "FROM with_weather GROUP BY years"
)

DAILY_CONDITION_COUNTS_SQL = (
    WEATHER_JOINED_WITH + "SELECT make_date(years, months, days) AS event_date,"
    + _COUNTER_SELECT + "FROM with_weather GROUP BY 1"
)

CONDITION_COUNTS_BY_TYPE_SQL = (
    WEATHER_JOINED_WITH + "SELECT primarytype," + _COUNTER_SELECT + "FROM with_weather GROUP BY primarytype"
)

CONDITION_COUNTS_BY_DISTRICT_SQL = (
    WEATHER_JOINED_WITH + "SELECT district, years," + _COUNTER_SELECT
    + "FROM with_weather GROUP BY district, years"
)

WEEKDAY_CONDITION_COUNTS_SQL = (
    WEATHER_JOINED_WITH + "SELECT CAST(isodow(make_date(years, months, days)) AS INT) AS weekday,"
    + _COUNTER_SELECT + "FROM with_weather GROUP BY 1"
)

BATCH_REBUILD_COUNTERS_SQL = (
    WEATHER_JOINED_WITH + "SELECT CAST(years AS VARCHAR) || CAST(months AS VARCHAR) AS yearsmonth,"
    + _COUNTER_SELECT + "FROM with_weather GROUP BY years, months"
)

MONTHLY_TEXT_ROUNDTRIP_SQL = MONTHLY_CONDITION_COUNTS_SQL

_CONDITIONS = ("clear", "fog", "rain", "snow", "hail", "thunder", "tornado")

CONDITION_OUTCOME_RATES_SQL = WEATHER_JOINED_WITH + ", flagged AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, {c}_delay AS d, "
    "coalesce(lower(trim(arrest)) = 'true', false) AS a, "
    "coalesce(lower(trim(domestic)) = 'true', false) AS m FROM with_weather"
    for c in _CONDITIONS
) + """)
SELECT condition, CAST(count_if(d = 1) AS BIGINT) AS incidents,
       CAST(count_if(d = 1 AND a) AS BIGINT) AS arrests,
       CAST(count_if(d = 1 AND m) AS BIGINT) AS domestic,
       CASE WHEN count_if(d = 1) > 0 THEN count_if(d = 1 AND a) / count_if(d = 1) END AS arrest_rate,
       CASE WHEN count_if(d = 1) > 0 THEN count_if(d = 1 AND m) / count_if(d = 1) END AS domestic_rate
FROM flagged GROUP BY condition"""

TEMPERATURE_BAND_COUNTS_SQL = WEATHER_JOINED_WITH + """
SELECT CAST(floor(mean_temperature / 10) * 10 AS INT) AS band_low, CAST(count(*) AS BIGINT) AS incidents,
       CAST(sum(rain_delay) AS BIGINT) AS rainy, CAST(sum(clear_delay) AS BIGINT) AS clear
FROM with_weather GROUP BY 1"""

TOP_BLOCKS_BY_CONDITION_SQL = WEATHER_JOINED_WITH + ", flagged AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, block FROM with_weather WHERE {c}_delay = 1 AND block IS NOT NULL"
    for c in _CONDITIONS
) + """), counted AS (
  SELECT condition, block, CAST(count(*) AS BIGINT) AS incidents FROM flagged GROUP BY 1, 2
), ranked AS (
  SELECT condition, CAST(row_number() OVER (PARTITION BY condition
         ORDER BY incidents DESC, block COLLATE "C" ASC) AS INT) AS block_rank, block, incidents
  FROM counted
)
SELECT * FROM ranked WHERE block_rank <= 10"""

MONTH_OVER_MONTH_CHANGE_SQL = WEATHER_JOINED_WITH + """, m AS (
  SELECT years, months, count(*) AS total_crime, sum(clear_delay) AS clear_total,
         years * 12 + months - 1 AS idx
  FROM with_weather GROUP BY years, months
), s AS (
  SELECT *, clear_total / total_crime * 100.0 AS clear_pct FROM m
)
SELECT a.years, a.months, CAST(a.total_crime AS BIGINT) AS total_crime,
       CAST(b.total_crime AS BIGINT) AS prev_total, a.clear_pct, b.clear_pct AS prev_clear_pct,
       a.clear_pct - b.clear_pct AS clear_pct_change
FROM s a LEFT JOIN s b ON b.idx = a.idx - 1"""

ROLLING_30_DAY_COUNTS_SQL = WEATHER_JOINED_WITH + """, d AS (
  SELECT make_date(years, months, days) AS event_date, count(*) AS t, sum(rain_delay) AS r
  FROM with_weather GROUP BY 1
)
SELECT a.event_date, CAST(sum(b.t) AS BIGINT) AS window_total, CAST(sum(b.r) AS BIGINT) AS window_rain,
       sum(b.r) / sum(b.t) AS rain_share
FROM d a JOIN d b ON b.event_date BETWEEN a.event_date - INTERVAL 29 DAY AND a.event_date
GROUP BY a.event_date"""

BLOCK_MONTHLY_COUNTS_SQL = WEATHER_JOINED_WITH + """
SELECT block, CAST(year(CAST(new_happeddate AS DATE)) AS INT) AS years,
       CAST(month(CAST(new_happeddate AS DATE)) AS INT) AS months,
       CAST(count(*) AS BIGINT) AS incidents,
       CAST(count_if(coalesce(lower(trim(arrest)) = 'true', false)) AS BIGINT) AS arrests
FROM cleaned WHERE new_happeddate IS NOT NULL AND block IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_WEATHER_PROFILE_SQL = """
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, CAST(count(*) AS BIGINT) AS rows,
       avg(meantemperature) AS avg_temperature,
       avg(CASE WHEN meanvisibility <> 999.9 THEN meanvisibility END) AS avg_visibility,
       avg(meanwindspeed) AS avg_windspeed,
       CAST(count_if(coalesce(fog, false)) AS BIGINT) AS fog_rows,
       CAST(count_if(coalesce(rain, false)) AS BIGINT) AS rain_rows,
       CAST(count_if(coalesce(snow, false)) AS BIGINT) AS snow_rows,
       CAST(count_if(coalesce(hail, false)) AS BIGINT) AS hail_rows,
       CAST(count_if(coalesce(thunder, false)) AS BIGINT) AS thunder_rows,
       CAST(count_if(coalesce(tornado, false)) AS BIGINT) AS tornado_rows,
       CAST(count_if(NOT (coalesce(fog, false) OR coalesce(rain, false) OR coalesce(snow, false)
            OR coalesce(hail, false) OR coalesce(thunder, false) OR coalesce(tornado, false))) AS BIGINT)
         AS clear_rows
FROM weather_summary WHERE station IN (SELECT code FROM stations WHERE name = 'ORD')
GROUP BY 1, 2"""

CONDITION_DAY_RATES_SQL = WEATHER_JOINED_WITH + """, days AS (
  SELECT make_date(year, month, day) AS d,
         bool_or(coalesce(fog, false)) AS fog, bool_or(coalesce(rain, false)) AS rain,
         bool_or(coalesce(snow, false)) AS snow, bool_or(coalesce(hail, false)) AS hail,
         bool_or(coalesce(thunder, false)) AS thunder, bool_or(coalesce(tornado, false)) AS tornado
  FROM weather_summary WHERE station IN (SELECT code FROM stations WHERE name = 'ORD') GROUP BY 1
), day_rows AS (
  SELECT 'clear' AS condition, count_if(NOT (fog OR rain OR snow OR hail OR thunder OR tornado)) AS days FROM days
  UNION ALL SELECT 'fog', count_if(fog) FROM days UNION ALL SELECT 'rain', count_if(rain) FROM days
  UNION ALL SELECT 'snow', count_if(snow) FROM days UNION ALL SELECT 'hail', count_if(hail) FROM days
  UNION ALL SELECT 'thunder', count_if(thunder) FROM days UNION ALL SELECT 'tornado', count_if(tornado) FROM days
), inc AS (
  SELECT 'clear' AS condition, sum(clear_delay) AS n FROM with_weather
  UNION ALL SELECT 'fog', sum(fog_delay) FROM with_weather UNION ALL SELECT 'rain', sum(rain_delay) FROM with_weather
  UNION ALL SELECT 'snow', sum(snow_delay) FROM with_weather UNION ALL SELECT 'hail', sum(hail_delay) FROM with_weather
  UNION ALL SELECT 'thunder', sum(thunder_delay) FROM with_weather
  UNION ALL SELECT 'tornado', sum(tornado_delay) FROM with_weather
)
SELECT d.condition, CAST(d.days AS BIGINT) AS days, CAST(coalesce(i.n, 0) AS BIGINT) AS incidents,
       CASE WHEN d.days > 0 THEN coalesce(i.n, 0) / d.days END AS per_day
FROM day_rows d LEFT JOIN inc i USING (condition)"""

STATION_NAME_CONFLICTS_SQL = """
SELECT upper(trim(name)) AS norm_name, CAST(count(DISTINCT name) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT code) AS BIGINT) AS codes
FROM stations GROUP BY 1 HAVING count(DISTINCT name) >= 2 OR count(*) >= 2"""

_RAW_FIELDS = ("unuse, id, casenumber, happeddate, block, iucr, primarytype, description, location, "
               "arrest, domestic, beat, district, ward, community, fbicode, xcoordinate, ycoordinate, "
               "year, updatedate, latitude, longitude, latlong")

REPEATED_INCIDENT_LINES_SQL = f"""
SELECT unuse, id, CAST(count(*) AS BIGINT) AS copies FROM crime_raw
GROUP BY {_RAW_FIELDS} HAVING count(*) >= 2"""

INCIDENT_ID_CONFLICTS_SQL = """
WITH v AS (
  SELECT id, casenumber, happeddate, block, iucr, primarytype, description, location, arrest, domestic,
         beat, district, ward, community, fbicode, xcoordinate, ycoordinate, year, updatedate, latitude,
         longitude, latlong, count(*) AS n
  FROM crime_raw WHERE id IS NOT NULL AND id <> 'ID' GROUP BY ALL
)
SELECT id, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS versions FROM v
GROUP BY id HAVING count(*) >= 2"""

WEATHER_DUPLICATE_DAYS_SQL = """
WITH v AS (
  SELECT station, year, month, day, meantemperature, meanvisibility, meanwindspeed,
         fog, rain, snow, hail, thunder, tornado, count(*) AS n
  FROM weather_summary GROUP BY ALL
)
SELECT station, CAST(year AS INT) AS year, CAST(month AS INT) AS month, CAST(day AS INT) AS day,
       CAST(sum(n) AS BIGINT) AS copies, count(*) > 1 AS conflicting
FROM v GROUP BY station, year, month, day HAVING sum(n) >= 2"""

WEATHER_COVERAGE_GAPS_SQL = """
WITH p AS (
  SELECT station, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM weather_summary
), r AS (
  SELECT station, min(d) AS lo, max(d) AS hi FROM p WHERE d IS NOT NULL GROUP BY station
), cal AS (
  SELECT station, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM r
)
SELECT station, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.station = cal.station AND p.d = cal.missing_date)"""

FIELD_CAST_FAILURES_SQL = WEATHER_JOINED_WITH + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS field,
       CAST(count_if(r.{c} IS NOT NULL AND r.{c} <> '') AS BIGINT) AS non_empty,
       CAST(count_if(r.{c} IS NOT NULL AND r.{c} <> '' AND ({_smallint('r.' + c)}) IS NULL) AS BIGINT) AS failed,
       CAST(count_if(regexp_full_match(r.{c}, '[+-]?[0-9]+[.][0-9]*')
                     AND ({_smallint('r.' + c)}) IS NOT NULL) AS BIGINT) AS fractional
FROM raw_kept r"""
    for c in ("beat", "district", "ward", "community", "fbicode", "year")
)

DATE_SPELLING_PROFILE_SQL = WEATHER_JOINED_WITH + """, classed AS (
  SELECT CASE WHEN happeddate = '' THEN 'empty'
              WHEN starts_with(happeddate, ' ') THEN 'leading_space'
              WHEN regexp_full_match(happeddate, '[0-9]{2}/[0-9]{2}/[0-9]{4} .+') THEN 'padded_with_time'
              WHEN regexp_full_match(happeddate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'padded'
              WHEN regexp_matches(happeddate, '^([0-9]/[0-9]{1,2}|[0-9]{1,2}/[0-9])/[0-9]{4}') THEN 'unpadded'
              ELSE 'other' END AS spelling,
         _p
  FROM (SELECT happeddate, regexp_extract(happeddate, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1) AS _p
        FROM crime_raw WHERE happeddate IS NOT NULL)
)
SELECT spelling, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(try_cast(CASE WHEN _p <> '' THEN printf('%04d-%02d-%02d',
            try_cast(split_part(_p, '/', 3) AS INT), try_cast(split_part(_p, '/', 1) AS INT),
            try_cast(split_part(_p, '/', 2) AS INT)) END AS DATE) IS NOT NULL) AS BIGINT) AS parsed
FROM classed GROUP BY spelling"""

INGEST_FUNNEL_COUNTS_SQL = WEATHER_JOINED_WITH + """
SELECT 'scanned' AS stage, CAST(count(*) AS BIGINT) AS rows FROM crime_raw
UNION ALL SELECT 'required', CAST(count(*) AS BIGINT) FROM cleaned
UNION ALL SELECT 'with_station', CAST(count(*) AS BIGINT) FROM with_station
UNION ALL SELECT 'with_weather', CAST(count(*) AS BIGINT) FROM with_weather"""

_MONTH_COUNTERS = ("total_crime", "fog_total", "rain_total", "snow_total", "hail_total",
                   "thunder_total", "tornado_total", "clear_total")

IMPORT_MONTH_CELLS_SQL = """
WITH c AS (
  SELECT row_key, "column" AS col, arg_max(value, version_ts) AS value FROM store_cells
  WHERE table_name = 'month_counters' GROUP BY row_key, "column"
)
SELECT row_key, CAST(substr(row_key, 1, 4) AS INT) AS years, CAST(substr(row_key, 5) AS INT) AS months,
""" + ",\n".join(
    f"""  CASE WHEN count_if(col = 'crime:{n}') = 0 THEN 0
       ELSE max(CASE WHEN col = 'crime:{n}' AND octet_length(value) = 8
                THEN CAST(('0x' || hex(value))::UBIGINT AS BIGINT) END) END AS {n}"""
    for n in _MONTH_COUNTERS
) + "\nFROM c GROUP BY row_key"

_FLAG_PLACES = list(enumerate(("fog", "rain", "snow", "hail", "thunder", "tornado"), 1))

OBSERVED_DAILY_HISTORY_SQL = """
WITH o AS (
  SELECT *, regexp_full_match(coalesce(indicators, ''), '[01]{6}') AS told FROM weather_observations
  QUALIFY row_number() OVER (PARTITION BY station, observed_at ORDER BY obs_id DESC) = 1
)
SELECT station, year(observed_at) AS year, month(observed_at) AS month, day(observed_at) AS day,
  avg(nullif(temperature, 9999.9)) AS meantemperature, avg(nullif(visibility, 999.9)) AS meanvisibility,
  avg(nullif(windspeed, 999.9)) AS meanwindspeed,
""" + ",\n".join(f"  bool_or(CASE WHEN told THEN indicators[{i}] = '1' END) AS {f}" for i, f in _FLAG_PLACES) + """
FROM o GROUP BY 1, 2, 3, 4"""

INCIDENT_RATES_BY_OBSERVED_WEATHER_SQL = """
WITH r AS (
  SELECT observed_at, indicators FROM weather_observations
  WHERE station IN (SELECT code FROM stations WHERE name = 'ORD') AND regexp_full_match(indicators, '[01]{6}')
  QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY obs_id DESC) = 1
), held AS (
  SELECT *, least(observed_at + INTERVAL 3 HOUR,
                  coalesce(lead(observed_at) OVER (ORDER BY observed_at), TIMESTAMP '9999-01-01')) AS until FROM r
), i AS (
  SELECT try_strptime(ltrim(happeddate, ' '), '%m/%d/%Y %I:%M:%S %p') AS at, count(*) AS n FROM crime_raw
  WHERE regexp_full_match(happeddate, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M') GROUP BY 1
), counted AS (
  SELECT observed_at, sum(n) AS n FROM i ASOF JOIN held h ON i.at >= h.observed_at WHERE i.at < h.until GROUP BY 1
), seen AS (
""" + " UNION ALL ".join(
    f"SELECT *, '{f}' AS condition FROM held WHERE {test}"
    for f, test in [("clear", "indicators = '000000'"), *((f, f"indicators[{i}] = '1'") for i, f in _FLAG_PLACES)]
) + """
)
SELECT year(observed_at) AS years, month(observed_at) AS months, condition,
  sum(epoch_us(until) - epoch_us(observed_at)) / 3.6e9 AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS incidents,
  coalesce(sum(n), 0) / (sum(epoch_us(until) - epoch_us(observed_at)) / 3.6e9) AS rate
FROM seen LEFT JOIN counted USING (observed_at) GROUP BY 1, 2, 3"""

FILL_WEATHER_GAPS_SQL = f"""
WITH w AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date FROM weather_summary WHERE date IS NOT NULL
), known AS (
  SELECT station, date, avg(meantemperature) AS meantemperature, avg(nullif(meanvisibility, 999.9)) AS meanvisibility,
    avg(meanwindspeed) AS meanwindspeed, {", ".join(f"coalesce(bool_or({f}), false) AS {f}" for _, f in _FLAG_PLACES)}
  FROM w GROUP BY 1, 2 HAVING count(coalesce({", ".join(f for _, f in _FLAG_PLACES)})) > 0
), calendar AS (
  SELECT station, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM w GROUP BY station
), placed AS (
  SELECT code, latitude, longitude FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), apart AS (
  SELECT a.code AS station, b.code AS source,
    min(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)) AS distance
  FROM placed a, placed b WHERE a.code <> b.code GROUP BY 1, 2
), chosen AS (
  SELECT station, date, station AS source FROM known
  UNION ALL
  SELECT g.station, g.date, (min((a.distance, a.source)) FILTER (k.date IS NOT NULL))[2]
  FROM (SELECT * FROM calendar ANTI JOIN known USING (station, date)) g
  LEFT JOIN apart a ON a.station = g.station LEFT JOIN known k ON k.station = a.source AND k.date = g.date
  GROUP BY 1, 2
)
SELECT c.station, year(c.date) AS year, month(c.date) AS month, day(c.date) AS day,
  k.* EXCLUDE (station, date), c.source AS source_station
FROM chosen c LEFT JOIN known k ON k.station = c.source AND k.date = c.date"""

NEAR_REPEAT_RISK_SQL = f"""
WITH newest AS (
  SELECT * FROM crime_raw WHERE id NOT IN ('', 'ID')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    CASE WHEN regexp_full_match(updatedate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M')
         THEN try_strptime(updatedate, '%m/%d/%Y %I:%M:%S %p') END DESC NULLS LAST,
    {" + ".join(f"({c} IS NOT NULL)::INT" for c in RAW_INCIDENT_FIELDS)} DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in RAW_INCIDENT_FIELDS)}) = 1
), i AS (
  SELECT id, primarytype, CAST(xcoordinate AS INT) AS x, CAST(ycoordinate AS INT) AS y,
    CAST(try_strptime(regexp_extract(happeddate, '^ *([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), '%m/%d/%Y') AS DATE) AS date
  FROM newest WHERE regexp_full_match(xcoordinate, '[0-9]{{1,7}}') AND regexp_full_match(ycoordinate, '[0-9]{{1,7}}') AND date IS NOT NULL
), s AS (
  SELECT * FROM i WHERE date <= (SELECT max(date) FROM i) - 56
), followed AS (
  SELECT DISTINCT s.id, s.primarytype, (f.date - s.date + 6) // 7 AS week
  FROM s JOIN i f ON f.primarytype IS NOT DISTINCT FROM s.primarytype AND f.date > s.date AND f.date <= s.date + 56
    AND pow(f.x - s.x, 2) + pow(f.y - s.y, 2) <= 1000000
)
SELECT a.primarytype, CAST(a.week AS INT) AS week, a.n AS incidents, count(f.id) AS repeated, count(f.id) / a.n AS share
FROM (SELECT primarytype, count(*) AS n, unnest(range(1, 9)) AS week FROM s GROUP BY 1) a
LEFT JOIN followed f ON f.primarytype IS NOT DISTINCT FROM a.primarytype AND f.week = a.week
GROUP BY a.primarytype, a.week, a.n"""
