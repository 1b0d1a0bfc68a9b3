"""Independent SQL statements of what the live-layer jobs return (DuckDB, batch replay).

The stream jobs must give the same result as replaying both topics in ``seq`` order in
one pass; these statements state that replay directly over crime_topic and weather_topic.
"""

_FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

_ANY_FLAG = " OR ".join(f"coalesce({f}, false)" for f in _FLAGS)

# Both topics decoded: validity, reason, parsed date and flags, as a WITH chain.
DECODED_WITH = r"""
WITH msgs AS (
  SELECT seq, arrival_ts, value, 'incident' AS kind FROM crime_topic
  UNION ALL SELECT seq, arrival_ts, value, 'weather' AS kind FROM weather_topic
), obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false)
                 THEN regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AND json_type(value) = 'OBJECT'
                 ELSE false END AS is_obj
  FROM msgs
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.year') END AS ty,
    CASE WHEN is_obj THEN json_type(value, '$.month') END AS tm,
    CASE WHEN is_obj THEN json_type(value, '$.day') END AS td,
    CASE WHEN is_obj THEN json_extract_string(value, '$.year') END AS y,
    CASE WHEN is_obj THEN json_extract_string(value, '$.month') END AS m,
    CASE WHEN is_obj THEN json_extract_string(value, '$.day') END AS d,
""" + ",\n".join(
    f"    CASE WHEN is_obj THEN json_type(value, '$.{f}') END AS t_{f}" for f in _FLAGS
) + r"""
  FROM obj
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
              AND regexp_full_match(d, '[0-9]+')
         THEN struct_pack(yi := try_cast(y AS INT), mi := try_cast(m AS INT), di := try_cast(d AS INT)) END AS p
  FROM f
), dated AS (
  SELECT *,
    CASE WHEN p.yi BETWEEN 1 AND 9999 AND p.mi BETWEEN 1 AND 12 AND p.di BETWEEN 1 AND 31
         THEN try_cast(printf('%04d-%02d-%02d', p.yi, p.mi, p.di) AS DATE) END AS pd
  FROM n
), reasoned AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN coalesce(ty, '') <> 'VARCHAR' OR coalesce(tm, '') <> 'VARCHAR' OR coalesce(td, '') <> 'VARCHAR'
           THEN 'missing_field'
         WHEN pd IS NULL THEN 'bad_date'
         WHEN kind = 'weather' AND NOT (""" + " AND ".join(
    f"coalesce(t_{f}, 'BOOLEAN') = 'BOOLEAN'" for f in _FLAGS
) + r""") THEN 'bad_flag'
    END AS reason
  FROM dated
), decoded AS (
  SELECT seq, kind, arrival_ts, value, reason IS NULL AS valid, reason,
         CASE WHEN reason IS NULL THEN pd END AS event_date,
""" + ",\n".join(
    f"         CASE WHEN reason IS NULL AND kind = 'weather' THEN coalesce(CAST(json_extract(value, '$.{f}') AS BOOLEAN), false) END AS {f}"
    for f in _FLAGS
) + r"""
  FROM reasoned
), intake AS (
  SELECT *, CASE WHEN fog IS NOT NULL THEN NOT (""" + _ANY_FLAG + r""") END AS clear FROM decoded
), versions AS (
  SELECT event_date, seq, fog, rain, snow, hail, thunder, tornado, clear
  FROM intake WHERE kind = 'weather' AND valid
), latest AS (
  SELECT * FROM versions v
  WHERE seq = (SELECT max(seq) FROM versions x WHERE x.event_date = v.event_date)
), assigned AS (
  SELECT i.seq, i.arrival_ts, i.valid, i.event_date,
         (SELECT max(v.seq) FROM versions v WHERE v.event_date = i.event_date AND v.seq < i.seq) AS weather_seq
  FROM intake i WHERE i.kind = 'incident'
), outcomes AS (
  SELECT a.seq, a.arrival_ts,
         CASE WHEN NOT a.valid THEN 'rejected' WHEN a.weather_seq IS NOT NULL THEN 'counted'
              ELSE 'no_weather' END AS status,
         a.event_date, a.weather_seq, v.fog, v.rain, v.snow, v.hail, v.thunder, v.tornado, v.clear
  FROM assigned a LEFT JOIN versions v ON v.seq = a.weather_seq
), live AS (
  SELECT CAST(year(event_date) AS INT) AS years, CAST(month(event_date) AS INT) AS months,
         CAST(count(*) AS BIGINT) AS total_crime,
""" + ",\n".join(
    f"         CAST(count_if({f}) AS BIGINT) AS {f}_total" for f in _FLAGS
) + r""",
         CAST(count_if(clear) AS BIGINT) AS clear_total
  FROM outcomes WHERE status = 'counted' GROUP BY 1, 2
)
"""

STREAM_REPORT_INTAKE_SQL = DECODED_WITH + (
    "SELECT seq, kind, valid, event_date, fog, rain, snow, hail, thunder, tornado, clear FROM intake"
)

MESSAGE_QUARANTINE_SQL = DECODED_WITH + "SELECT seq, kind, reason, value FROM intake WHERE NOT valid"

STREAM_LATEST_WEATHER_SQL = DECODED_WITH + "SELECT * FROM latest"

LOOKUP_DAY_WEATHER_SQL = DECODED_WITH + "SELECT * FROM latest WHERE event_date = DATE '2001-01-01'"

WEATHER_VERSION_RANGES_SQL = DECODED_WITH + """
SELECT event_date, seq, lead(seq) OVER (PARTITION BY event_date ORDER BY seq) AS next_seq,
       fog, rain, snow, hail, thunder, tornado, clear
FROM versions"""

STREAM_OUTCOMES_SQL = DECODED_WITH + "SELECT seq, status, event_date, weather_seq FROM outcomes"

STREAM_MONTHLY_COUNTERS_SQL = DECODED_WITH + "SELECT * FROM live"

STREAM_CONDITION_SHARES_SQL = DECODED_WITH + """
SELECT years, months, total_crime,
       clear_total / total_crime * 100 AS clear_pct, fog_total / total_crime * 100 AS fog_pct,
       rain_total / total_crime * 100 AS rain_pct, snow_total / total_crime * 100 AS snow_pct,
       hail_total / total_crime * 100 AS hail_pct, thunder_total / total_crime * 100 AS thunder_pct,
       tornado_total / total_crime * 100 AS tornado_pct
FROM live"""

LIVE_DAILY_OUTCOMES_SQL = DECODED_WITH + """
SELECT event_date, CAST(count_if(status = 'counted') AS BIGINT) AS counted,
       CAST(count_if(status = 'no_weather') AS BIGINT) AS no_weather
FROM outcomes WHERE status IN ('counted', 'no_weather') GROUP BY event_date"""

STATUS_COUNTS_BY_ARRIVAL_DAY_SQL = DECODED_WITH + """
SELECT CAST(arrival_ts AS DATE) AS arrival_day, status, CAST(count(*) AS BIGINT) AS messages
FROM outcomes GROUP BY 1, 2"""

WEATHER_RECLASSIFIED_INCIDENTS_SQL = DECODED_WITH + """
SELECT o.seq, o.event_date, o.weather_seq AS counted_seq, l.seq AS final_seq
FROM outcomes o JOIN latest l ON l.event_date = o.event_date
WHERE o.status = 'counted' AND o.weather_seq <> l.seq AND (""" + " OR ".join(
    f"o.{f} IS DISTINCT FROM l.{f}" for f in _FLAGS
) + ")"

DAY_KEY_COLLISIONS_SQL = DECODED_WITH + """
SELECT CAST(year(event_date) AS VARCHAR) || CAST(month(event_date) AS VARCHAR) || CAST(day(event_date) AS VARCHAR)
         AS row_key,
       CAST(count(*) AS BIGINT) AS dates, min(event_date) AS first_date, max(event_date) AS last_date
FROM latest GROUP BY 1 HAVING count(*) >= 2"""

LATE_REPORT_LAG_SQL = DECODED_WITH + """, lagged AS (
  SELECT CAST(arrival_ts AS DATE) - event_date AS lag FROM intake WHERE kind = 'incident' AND valid
)
SELECT CASE WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'same_day' WHEN lag <= 3 THEN '1_3'
            WHEN lag <= 30 THEN '4_30' WHEN lag <= 365 THEN '31_365' ELSE 'over_365' END AS band,
       CAST(count(*) AS BIGINT) AS messages
FROM lagged GROUP BY 1"""

POSSIBLE_RESENDS_SQL = """
SELECT a.seq, max(b.seq) AS prior_seq
FROM crime_topic a JOIN crime_topic b
  ON a.value = b.value AND b.seq < a.seq AND b.arrival_ts >= a.arrival_ts - INTERVAL 600 SECOND
GROUP BY a.seq"""

FORM_POST_VALIDATION_SQL = """
WITH p AS (
  SELECT *, lag(struct_pack(post_id := post_id, form := form, year := year, month := month, day := day,
                            fog := fog, rain := rain, snow := snow, hail := hail, thunder := thunder,
                            tornado := tornado)) OVER (ORDER BY post_id) AS prev
  FROM form_posts
), d AS (
  SELECT *,
    CASE WHEN coalesce(year, '') = '' OR coalesce(month, '') = '' OR coalesce(day, '') = '' THEN 'missing_field'
         WHEN NOT (regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
                   AND regexp_full_match(day, '[0-9]+')) THEN 'bad_date'
         WHEN NOT (try_cast(year AS INT) BETWEEN 1 AND 9999 AND try_cast(month AS INT) BETWEEN 1 AND 12
                   AND try_cast(day AS INT) BETWEEN 1 AND 31)
              OR try_cast(printf('%04d-%02d-%02d', try_cast(year AS INT), try_cast(month AS INT),
                                 try_cast(day AS INT)) AS DATE) IS NULL THEN 'bad_date'
         ELSE 'ok' END AS status
  FROM p
)
SELECT post_id, status,
       CASE WHEN status = 'ok' THEN make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) END
         AS event_date,
       CASE WHEN prev IS NOT NULL AND prev.form IS NOT DISTINCT FROM form AND prev.year IS NOT DISTINCT FROM year
                 AND prev.month IS NOT DISTINCT FROM month AND prev.day IS NOT DISTINCT FROM day
                 AND prev.fog IS NOT DISTINCT FROM fog AND prev.rain IS NOT DISTINCT FROM rain
                 AND prev.snow IS NOT DISTINCT FROM snow AND prev.hail IS NOT DISTINCT FROM hail
                 AND prev.thunder IS NOT DISTINCT FROM thunder AND prev.tornado IS NOT DISTINCT FROM tornado
            THEN prev.post_id END AS repeat_of
FROM d"""

# Stored counters and weather, then a replay of the messages that the dump doesn't cover. A stored
# key's weather holds for every day of 1900 to 2099 with that key, which is more than the topics name.
RESUME_FROM_STORE_DUMP_SQL = DECODED_WITH + """
, cells AS (
  SELECT table_name, row_key, "column" AS col, arg_max(value, version_ts) AS value FROM store_cells GROUP BY ALL
), stored AS (
  SELECT row_key AS yearsmonth,
""" + ",\n".join(
    f"""    CASE WHEN count_if(col = 'crime:{c}') = 0 THEN 0
         ELSE max(CASE WHEN col = 'crime:{c}' AND octet_length(value) = 8
                  THEN CAST(('0x' || hex(value))::UBIGINT AS BIGINT) END) END AS {c}"""
    for c in ("total_crime", *(f"{f}_total" for f in _FLAGS), "clear_total")
) + """
  FROM cells WHERE table_name = 'month_counters' GROUP BY row_key
), days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) r(d)
), reports AS (
  SELECT d AS event_date, -1 AS seq,
""" + ",\n".join(
    f"    coalesce(max(CASE WHEN col = 'weather:{f}' THEN hex(value) SIMILAR TO '.*[1-9A-F].*' END), false) AS {f}" for f in _FLAGS
) + """
  FROM cells JOIN days ON row_key = year(d) || '' || month(d) || '' || day(d)
  WHERE table_name = 'day_weather' GROUP BY d
  UNION ALL
  SELECT event_date, seq, """ + ", ".join(_FLAGS) + """ FROM decoded
  WHERE kind = 'weather' AND valid AND arrival_ts > (SELECT max(version_ts) FROM store_cells)
), since AS (
  SELECT year(i.event_date) || '' || month(i.event_date) AS yearsmonth, count(*) AS total_crime,
""" + ",\n".join(f"    count_if(r.{f}) AS {f}_total" for f in _FLAGS) + """,
    count_if(NOT (""" + " OR ".join(f"r.{f}" for f in _FLAGS) + """)) AS clear_total
  FROM decoded i ASOF JOIN reports r ON i.event_date = r.event_date AND i.seq > r.seq
  WHERE i.kind = 'incident' AND i.valid AND i.arrival_ts > (SELECT max(version_ts) FROM store_cells)
  GROUP BY 1
)
SELECT coalesce(s.yearsmonth, l.yearsmonth) AS yearsmonth,
""" + ",\n".join(
    f"  CASE WHEN s.yearsmonth IS NULL THEN l.{c} ELSE s.{c} + coalesce(l.{c}, 0) END AS {c}"
    for c in ("total_crime", *(f"{f}_total" for f in _FLAGS), "clear_total")
) + """
FROM stored s FULL JOIN since l ON s.yearsmonth = l.yearsmonth
"""
