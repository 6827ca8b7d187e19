"""DuckDB SQL stating what the jobs return, over views named after the input
tables (``gauge_lines``, ``station_lines``, ``hourly_obs``, ``daily_obs``).

The statements are written in shapes different from the Spark plans (row
numbers instead of maxima, ``NOT EXISTS`` instead of conditional counts,
correlated subqueries instead of windows) so that they check the plans
independently.  Jobs that write tables are stated by the rows they return.
"""

from __future__ import annotations

# Non-blank delivered lines, one per (file_name, line_no), one trailing CR dropped.
_SCANNED = r"""
scanned AS (
  SELECT DISTINCT file_name, line_no, v AS value, received_at FROM (
    SELECT file_name, line_no, received_at,
           CASE WHEN suffix(value, chr(13)) THEN substring(value, 1, length(value) - 1)
                ELSE value END AS v
    FROM gauge_lines)
  WHERE NOT regexp_matches(v, '^[ \t\n\r\f\v]*$')
)"""

# Lines with n, date and the first failing check (NULL when valid).
_CLASSIFIED = _SCANNED + r""",
fields AS (
  SELECT *,
    CASE WHEN regexp_matches(substring(value, 28, 3), '^[0-9]{3}$')
         THEN CAST(substring(value, 28, 3) AS INTEGER) END AS n,
    CASE WHEN regexp_matches(substring(value, 18, 4) || substring(value, 22, 2) || substring(value, 26, 2), '^[0-9]{8}$')
          AND substring(value, 18, 4) <> '0000'
         THEN CAST(try_strptime(substring(value, 18, 4) || '-' || substring(value, 22, 2) || '-' || substring(value, 26, 2), '%Y-%m-%d') AS DATE)
    END AS d
  FROM scanned
),
classified AS (
  SELECT *,
    CASE WHEN length(value) < 30 OR n IS NULL OR n = 0 THEN 'bad_count'
         WHEN d IS NULL THEN 'bad_date'
         WHEN length(value) < 40 + 12 * (n - 1) THEN 'short_line'
         WHEN NOT list_bool_and(list_transform(range(n), lambda i:
                regexp_matches(substring(value, 31 + 12 * i, 4), '^[0-9]{4}$')
                AND regexp_matches(trim(substring(value, 35 + 12 * i, 6), ' '), '^-?[0-9]+$')))
         THEN 'bad_number'
    END AS reason
  FROM fields
),
valid AS (
  SELECT file_name, line_no, received_at, value, n, d AS read_date,
         substring(value, 4, 6) AS station, substring(value, 4, 2) AS state_code,
         substring(value, 16, 2) AS units
  FROM classified WHERE reason IS NULL
)"""


def _flag(pos: str) -> str:
    return f"CASE WHEN substring(value, {pos}, 1) = '' THEN ' ' ELSE substring(value, {pos}, 1) END"


# All groups of valid lines, g counted from 0.
_GROUPS = _CLASSIFIED + f""",
grp AS (
  SELECT file_name, line_no, received_at, station, state_code, units, read_date, n, g,
         CAST(substring(value, 31 + 12 * g, 4) AS INTEGER) AS read_hour,
         CAST(trim(substring(value, 35 + 12 * g, 6), ' ') AS INTEGER) AS amount,
         {_flag('41 + 12 * g')} AS flag1,
         {_flag('42 + 12 * g')} AS flag2
  FROM (SELECT *, unnest(range(n)) AS g FROM valid)
)"""

# Winning line of every station-day.
_WINNERS = _GROUPS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, read_date
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rk
  FROM valid
),
win AS (SELECT * FROM ranked WHERE rk = 1)"""

_COMPLETE_H = """
cmh AS (
  SELECT station, period, CAST(sum(amount) AS BIGINT) AS amount,
         CASE WHEN max(units) = 'HI' THEN 1 ELSE 2 END AS units_flag
  FROM (SELECT DISTINCT * FROM hourly_obs) h
  GROUP BY station, period
  HAVING NOT bool_or(coalesce(flag1 IN ('a', 'A', ',', '[', ']', '{', '}') OR flag2 IN ('Q', 'q'), false))
)"""

# Segments of distinct marker rows within station-months.
_BY_CLOCK = (
    "(read_date - DATE '1970-01-01') * 2400 + read_hour NULLS LAST, flag1 NULLS LAST, flag2 NULLS LAST, "
    "read_date NULLS LAST, read_hour NULLS LAST"
)
_BY_DAY = "read_date NULLS LAST, read_hour NULLS LAST, flag1 NULLS LAST, flag2 NULLS LAST"
_ORDERED_SEGMENTS = """
drows AS (
  SELECT station, period, read_date, read_hour, flag1, flag2,
         min(units) AS units, min(amount) AS amount
  FROM hourly_obs GROUP BY station, period, read_date, read_hour, flag1, flag2
),
seg AS (
  SELECT *,
    coalesce(sum(CASE WHEN flag1 IN ('A', ']', '}') THEN 1 ELSE 0 END) OVER (
      PARTITION BY station, period ORDER BY @order
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment,
    coalesce(flag1 IN ('a', '[', '{'), false) AS is_open,
    coalesce(flag1 IN ('A', ']', '}'), false) AS is_close
  FROM drows
),
opens AS (
  SELECT * FROM (
    SELECT station, period, segment, read_date AS open_date, read_hour AS open_hour, flag1 AS opener,
           row_number() OVER (PARTITION BY station, period, segment
                              ORDER BY @order) AS r
    FROM seg WHERE is_open) WHERE r = 1
),
closes AS (
  SELECT station, period, segment, read_date AS close_date, read_hour AS close_hour,
         flag1 AS closer, flag2 AS close_flag2, amount AS close_amount
  FROM seg WHERE is_close
),
intervals AS (
  SELECT coalesce(o.station, c.station) AS station, coalesce(o.period, c.period) AS period,
         coalesce(o.segment, c.segment) AS segment,
         open_date, open_hour, close_date, close_hour, closer, opener, close_amount,
         CASE WHEN o.segment IS NOT NULL AND c.segment IS NOT NULL THEN
           CAST((close_date - open_date) * 24 + floor(close_hour / 100) - floor(open_hour / 100) + 1 AS BIGINT)
         END AS length_hours,
         (o.segment IS NOT NULL AND c.segment IS NOT NULL
          AND (closer IN (']', '}') OR coalesce(closer = 'A' AND close_flag2 = 'Q', false))) AS charged
  FROM opens o FULL OUTER JOIN closes c
    ON o.station = c.station AND o.period IS NOT DISTINCT FROM c.period AND o.segment = c.segment
),
mh AS (
  SELECT m.station, m.period,
    CAST(coalesce((SELECT sum(length_hours) FROM intervals i
                   WHERE i.station = m.station AND i.period IS NOT DISTINCT FROM m.period AND i.charged), 0)
       + (SELECT count(*) FROM seg s WHERE s.station = m.station AND s.period IS NOT DISTINCT FROM m.period
          AND s.flag2 IN ('Q', 'q') AND NOT s.is_open AND NOT s.is_close) AS BIGINT) AS missing_hours,
    m.units_min
  FROM (SELECT station, period, min(units) AS units_min FROM hourly_obs GROUP BY station, period) m
),
cov AS (
  SELECT station, period, hours, missing_hours,
         1.0 - missing_hours / hours AS coverage,
         CASE WHEN missing_hours = 0 THEN 'F' WHEN missing_hours = hours THEN 'M' ELSE 'P' END AS cov_flag,
         CASE WHEN units_min = 'HI' THEN 1 ELSE 2 END AS units_flag
  FROM (SELECT *, CAST(day(last_day(CAST(period || '-01' AS DATE))) * 24 AS INTEGER) AS hours FROM mh)
)"""
_SEGMENTS = _ORDERED_SEGMENTS.replace("@order", _BY_CLOCK)
_DAY_SEGMENTS = _ORDERED_SEGMENTS.replace("@order", _BY_DAY)

# Typed station history.
_HIST = r"""
sl AS (
  SELECT DISTINCT file_name, line_no, value FROM station_lines
  WHERE NOT regexp_matches(value, '^[ \t\n\r\f\v]*$')
),
raw AS (
  SELECT file_name, line_no,
""" + ",\n".join(
    f"    nullif(regexp_replace(substring(value, {s}, {ln}), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '') AS {name}"
    for name, s, ln in (
        ("source_id", 1, 20), ("source", 22, 10), ("begin_date", 33, 8), ("end_date", 42, 8),
        ("station_status", 51, 20), ("ncdcstn_id", 72, 20), ("coop_id", 198, 20),
        ("ghcnd_id", 240, 20), ("name_pr_sh", 362, 30), ("name_coop_sh", 494, 30),
        ("nws_climate_div", 727, 10), ("state", 779, 10), ("county", 790, 50),
        ("nws_st_code", 841, 2), ("fips_country_code", 844, 2), ("nws_region", 948, 30),
        ("elev_ground", 990, 40), ("elev_barom", 1052, 40), ("lat", 1300, 20), ("lon", 1321, 20),
        ("relocation", 1353, 62), ("utc_offset", 1416, 16), ("ghcnmlt_id", 1575, 20),
        ("county_fips_code", 1596, 5), ("igra_id", 1755, 30), ("hpd_id", 1786, 20),
    )
) + r"""
  FROM sl
),
hist AS (
  SELECT file_name, line_no, source_id, source,
""" + ",\n".join(
    f"    CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') AND substring({c}, 1, 4) <> '0000' "
    f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END AS {c}"
    for c in ("begin_date", "end_date")
) + """,
    station_status, ncdcstn_id, coop_id, ghcnd_id, name_pr_sh, name_coop_sh, nws_climate_div,
    state, county, nws_st_code, fips_country_code, nws_region,
""" + ",\n".join(
    f"    CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST({c} AS DOUBLE) END AS {c}"
    for c in ("elev_ground", "elev_barom", "lat", "lon")
) + """,
    relocation,
    CASE WHEN regexp_matches(utc_offset, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(utc_offset AS DOUBLE) END AS utc_offset,
    ghcnmlt_id, county_fips_code, igra_id, hpd_id
  FROM raw
),
latest AS (
  SELECT * FROM hist h
  WHERE coop_id IS NOT NULL
    AND begin_date = (SELECT max(begin_date) FROM hist x WHERE x.coop_id = h.coop_id)
),
master AS (
  SELECT DISTINCT coop_id AS station, state, nws_st_code, fips_country_code, elev_ground, lat, lon,
         utc_offset, county_fips_code
  FROM latest WHERE coop_id IN (SELECT station FROM daily_obs)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


QUERIES: dict[str, str] = {
    "scan_observation_files": _with(_SCANNED) + "SELECT file_name, line_no, value FROM scanned",
    "rejected_observation_lines": _with(_CLASSIFIED)
    + "SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL",
    "parse_day_records": _with(_GROUPS) + """
SELECT file_name, line_no, station, state_code, units, read_date, n,
       list({'read_hour': read_hour, 'amount': amount, 'flag1': flag1, 'flag2': flag2} ORDER BY g) AS groups
FROM grp GROUP BY file_name, line_no, station, state_code, units, read_date, n""",
    "hourly_readings": _with(_GROUPS) + """
SELECT file_name, line_no, CAST(g + 1 AS INTEGER) AS group_no, station, state_code, units, read_date,
       read_hour, amount, flag1, flag2, strftime(read_date, '%Y-%m') AS period
FROM grp WHERE g < n - 1""",
    "daily_totals": _with(_GROUPS) + """
SELECT file_name, line_no, station, state_code, units, read_date, strftime(read_date, '%Y-%m') AS period,
       amount, flag1, flag2
FROM grp WHERE g = n - 1""",
    "load_observation_files": _with(_WINNERS) + """
SELECT w.station, w.read_date, w.state_code, w.units, g.amount, g.flag1, g.flag2,
       strftime(w.read_date, '%Y-%m') AS period, w.n - 1 AS hours
FROM win w JOIN grp g ON g.file_name = w.file_name AND g.line_no = w.line_no AND g.g = w.n - 1""",
    "doubled_deliveries": """
SELECT file_name, max(c) AS copies, count(*) AS lines
FROM (SELECT file_name, line_no, count(*) AS c FROM gauge_lines GROUP BY file_name, line_no)
GROUP BY file_name HAVING max(c) > 1""",
    "late_arrivals": _with(_CLASSIFIED) + """
SELECT file_name, strftime(read_date, '%Y-%m') AS period, count(*) AS late_lines,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM (SELECT *, CAST(received_at AS DATE) - last_day(read_date) AS lateness FROM valid)
WHERE lateness > 60 GROUP BY 1, 2""",
    "raw_record_counts": _with(_CLASSIFIED) + r""",
ly AS (
  SELECT c.*, CAST(nullif(regexp_extract(regexp_extract(file_name, '([^/\\]*)$', 1), '([0-9]{4})\.(txt|dat)$', 1), '') AS INTEGER) AS year
  FROM classified c
),
per AS (
  SELECT year, count(DISTINCT file_name) AS files, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
         coalesce(sum(n - 1) FILTER (WHERE reason IS NULL), 0) AS hourly_records
  FROM ly WHERE year IS NOT NULL GROUP BY year
)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines,
       coalesce(valid_lines, 0) AS valid_lines, CAST(coalesce(hourly_records, 0) AS BIGINT) AS hourly_records
FROM (SELECT unnest(range((SELECT min(year) FROM per), (SELECT max(year) FROM per) + 1)) AS year) y
LEFT JOIN per USING (year)""",
    "table_counts_by_year": """
WITH t AS (
  SELECT TRY_CAST(substring(period, 1, 4) AS INTEGER) AS year, 1 AS d, 0 AS h FROM daily_obs
  UNION ALL SELECT TRY_CAST(substring(period, 1, 4) AS INTEGER), 0, 1 FROM hourly_obs)
SELECT year, CAST(sum(d) AS BIGINT) AS daily_rows, CAST(sum(h) AS BIGINT) AS hourly_rows
FROM t WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT NULL, CAST(sum(d) AS BIGINT), CAST(sum(h) AS BIGINT) FROM t""",
    "daily_error_days": "SELECT DISTINCT station, read_date FROM daily_obs WHERE flag1 IN ('I', 'P')",
    "hourly_error_days": """
SELECT DISTINCT station, read_date FROM hourly_obs
WHERE flag1 IN ('[', ']', '{', '}') OR flag2 IN ('Q', 'q')""",
    "accumulation_marker_counts": """
SELECT station, read_date, count(DISTINCT (read_hour, flag1)) AS count1
FROM hourly_obs WHERE flag1 IN ('a', 'A') GROUP BY station, read_date""",
    "unknown_flag_values": """
SELECT table_name, column_name, value, count(*) AS rows FROM (
  SELECT 'hourly_obs' AS table_name, 'flag1' AS column_name, flag1 AS value FROM hourly_obs
   WHERE flag1 IS NULL OR flag1 NOT IN (' ', 'a', 'A', '[', ']', '{', '}', ',')
  UNION ALL SELECT 'hourly_obs', 'flag2', flag2 FROM hourly_obs WHERE flag2 IS NULL OR flag2 NOT IN (' ', 'Q', 'q')
  UNION ALL SELECT 'daily_obs', 'flag1', flag1 FROM daily_obs WHERE flag1 IS NULL OR flag1 NOT IN (' ', 'I', 'P')
  UNION ALL SELECT 'daily_obs', 'flag2', flag2 FROM daily_obs WHERE flag2 IS NULL OR flag2 NOT IN (' '))
GROUP BY ALL""",
    "daily_hourly_total_mismatch": """
WITH hs AS (
  SELECT station, read_date, CAST(coalesce(sum(amount) FILTER (WHERE amount <> 99999), 0) AS BIGINT) AS hourly_sum
  FROM (SELECT DISTINCT * FROM hourly_obs) GROUP BY station, read_date)
SELECT d.station, d.read_date, d.amount AS daily_amount, hs.hourly_sum
FROM (SELECT DISTINCT station, read_date, amount FROM daily_obs) d
JOIN hs ON hs.station = d.station AND hs.read_date = d.read_date
WHERE d.amount <> hs.hourly_sum""",
    "daily_without_hourly": """
SELECT DISTINCT station, read_date, amount, flag1 FROM daily_obs d
WHERE NOT EXISTS (SELECT 1 FROM hourly_obs h WHERE h.station = d.station AND h.read_date = d.read_date)""",
    "invalid_hour_values": """
SELECT station, read_date, read_hour FROM hourly_obs
WHERE read_hour IS NULL OR read_hour NOT IN (SELECT unnest(range(100, 2500, 100)))""",
    "key_consistency_check": """
SELECT * FROM (
  SELECT 'hourly_obs' AS table_name, station, read_date, 'state_code' AS problem FROM hourly_obs
   WHERE state_code IS DISTINCT FROM substring(station, 1, 2)
  UNION ALL SELECT 'hourly_obs', station, read_date, 'period' FROM hourly_obs
   WHERE read_date IS NULL OR period IS DISTINCT FROM strftime(read_date, '%Y-%m')
  UNION ALL SELECT 'hourly_obs', station, read_date, 'units' FROM hourly_obs
   WHERE units IS NULL OR units NOT IN ('HI', 'HT')
  UNION ALL SELECT 'daily_obs', station, read_date, 'state_code' FROM daily_obs
   WHERE state_code IS DISTINCT FROM substring(station, 1, 2)
  UNION ALL SELECT 'daily_obs', station, read_date, 'period' FROM daily_obs
   WHERE read_date IS NULL OR period IS DISTINCT FROM strftime(read_date, '%Y-%m')
  UNION ALL SELECT 'daily_obs', station, read_date, 'units' FROM daily_obs
   WHERE units IS NULL OR units NOT IN ('HI', 'HT'))""",
    "months_missing_first_day": """
SELECT * FROM (
  SELECT 'hourly_obs' AS table_name, station, period, min(read_date) AS first_present FROM hourly_obs h
  GROUP BY station, period
  HAVING NOT bool_or(coalesce(read_date = TRY_CAST(period || '-01' AS DATE), false))
  UNION ALL
  SELECT 'daily_obs', station, period, min(read_date) FROM daily_obs
  GROUP BY station, period
  HAVING NOT bool_or(coalesce(read_date = TRY_CAST(period || '-01' AS DATE), false)))""",
    "units_changes": """
SELECT * FROM (
  SELECT 'hourly_obs' AS table_name, station, period,
         count(*) FILTER (WHERE units = 'HI') AS hi_rows, count(*) FILTER (WHERE units <> 'HI') AS other_rows,
         CASE WHEN min(units) = 'HI' THEN 1 ELSE 2 END AS min_rule_flag,
         CASE WHEN max(units) = 'HI' THEN 1 ELSE 2 END AS max_rule_flag
  FROM (SELECT DISTINCT * FROM hourly_obs) GROUP BY station, period
  UNION ALL
  SELECT 'daily_obs', station, period,
         count(*) FILTER (WHERE units = 'HI'), count(*) FILTER (WHERE units <> 'HI'),
         CASE WHEN min(units) = 'HI' THEN 1 ELSE 2 END, CASE WHEN max(units) = 'HI' THEN 1 ELSE 2 END
  FROM (SELECT DISTINCT * FROM daily_obs) GROUP BY station, period)
WHERE hi_rows > 0 AND other_rows > 0""",
    "duplicate_hourly_keys": """
SELECT station, read_date, read_hour, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hourly_obs x
         WHERE x.station = h.station AND x.read_date IS NOT DISTINCT FROM h.read_date
           AND x.read_hour IS NOT DISTINCT FROM h.read_hour)) AS variants
FROM hourly_obs h GROUP BY station, read_date, read_hour HAVING count(*) > 1""",
    "duplicate_daily_keys": """
SELECT station, read_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_obs x
         WHERE x.station = d.station AND x.read_date IS NOT DISTINCT FROM d.read_date)) AS variants
FROM daily_obs d GROUP BY station, read_date HAVING count(*) > 1""",
    "period_hours": """
SELECT DISTINCT station, period, CAST(day(last_day(CAST(period || '-01' AS DATE))) * 24 AS INTEGER) AS hours
FROM hourly_obs""",
    "flag_intervals": _with(_SEGMENTS) + """
SELECT station, period, CAST(segment AS INTEGER) AS segment, open_date, open_hour, close_date, close_hour,
       closer, length_hours, charged
FROM intervals""",
    "missing_hours": _with(_SEGMENTS) + "SELECT station, period, missing_hours FROM mh",
    "station_coverage": _with(_SEGMENTS) + "SELECT * FROM cov",
    "compute_period_coverage": _with(_SEGMENTS) + "SELECT * FROM cov WHERE period IS NOT NULL",
    "coverage_by_state_year": _with(_SEGMENTS) + """
SELECT substring(station, 1, 2) AS state_code, CAST(substring(period, 1, 4) AS INTEGER) AS year,
       count(*) AS station_months, count(*) FILTER (WHERE cov_flag = 'F') AS full,
       count(*) FILTER (WHERE cov_flag = 'P') AS partial, count(*) FILTER (WHERE cov_flag = 'M') AS missing,
       count(DISTINCT station) AS stations, avg(coverage) AS mean_coverage
FROM cov GROUP BY 1, 2""",
    "marker_anomalies": _with(_DAY_SEGMENTS) + """
SELECT s.station, s.period, k.kind, s.read_date, s.read_hour
FROM seg s
JOIN LATERAL (
  SELECT CASE
    WHEN s.is_open AND EXISTS (SELECT 1 FROM opens o WHERE o.station = s.station AND o.period IS NOT DISTINCT FROM s.period
         AND o.segment = s.segment AND (o.open_date, o.open_hour, o.opener) IS DISTINCT FROM (s.read_date, s.read_hour, s.flag1))
      THEN 'duplicate_start'
    WHEN s.is_open AND NOT EXISTS (SELECT 1 FROM closes c WHERE c.station = s.station AND c.period IS NOT DISTINCT FROM s.period
         AND c.segment = s.segment) THEN 'unclosed'
    WHEN s.is_close AND NOT EXISTS (SELECT 1 FROM opens o WHERE o.station = s.station AND o.period IS NOT DISTINCT FROM s.period
         AND o.segment = s.segment) THEN CASE WHEN s.flag1 = 'A' THEN 'missing_start' ELSE 'orphan_close' END
  END AS kind) k ON true
WHERE k.kind IS NOT NULL""",
    "accumulation_spans": _with(_SEGMENTS) + """
SELECT station, period, open_date AS start_date, open_hour AS start_hour, close_date AS end_date,
       close_hour AS end_hour, length_hours, close_amount AS amount, close_date > open_date AS crosses_day
FROM intervals WHERE opener = 'a' AND closer = 'A'""",
    "complete_months_hourly": _with(_COMPLETE_H) + "SELECT * FROM cmh",
    "complete_years_hourly": _with(_COMPLETE_H) + """
SELECT station, CAST(substring(period, 1, 4) AS INTEGER) AS year, CAST(sum(amount) AS BIGINT) AS amount,
       max(units_flag) AS units_flag
FROM cmh GROUP BY 1, 2 HAVING count(*) = 12""",
    "state_monthly_totals": _with(_COMPLETE_H) + """
SELECT substring(station, 1, 2) AS state_code, period, units_flag, count(*) AS stations,
       CAST(sum(amount) AS BIGINT) AS amount, sum(amount) / count(*) AS mean_amount,
       CAST(max(amount) AS BIGINT) AS max_amount
FROM cmh GROUP BY 1, 2, 3""",
    "top_wettest_days": """
SELECT state_code, CAST(rank AS INTEGER) AS rank, station, read_date, amount FROM (
  SELECT substring(station, 1, 2) AS state_code, station, read_date, amount,
         row_number() OVER (PARTITION BY substring(station, 1, 2)
                            ORDER BY amount DESC, station, read_date) AS rank
  FROM (SELECT DISTINCT * FROM daily_obs
        WHERE units = 'HI' AND flag1 = ' ' AND amount IS NOT NULL))
WHERE rank <= 10""",
    "diurnal_profile": """
WITH c AS (SELECT DISTINCT * FROM hourly_obs WHERE flag1 = ' ' AND flag2 = ' ' AND amount IS DISTINCT FROM 99999),
p AS (SELECT station, units, read_hour, count(*) AS readings, count(*) FILTER (WHERE amount > 0) AS wet_readings,
             CAST(sum(amount) AS BIGINT) AS total_amount FROM c GROUP BY 1, 2, 3)
SELECT p.*, p.total_amount / nullif(sum(p.total_amount) OVER (PARTITION BY station, units), 0) AS share FROM p""",
    "station_activity_spans": """
SELECT station, min(read_date) AS first_date, max(read_date) AS last_date,
       count(DISTINCT read_date) AS days, count(DISTINCT period) AS months,
       string_agg(DISTINCT units, ',' ORDER BY units) AS units_values
FROM daily_obs GROUP BY station""",
    "date_dimension": """
SELECT CAST(d - DATE '0001-01-01' + 1 AS INTEGER) AS id, strftime(d, '%Y-%m-%d') AS iso_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, strftime(d, '%Y-%m') AS period
FROM (SELECT CAST(unnest(generate_series((SELECT min(read_date) FROM daily_obs),
                                         (SELECT max(read_date) FROM daily_obs), INTERVAL 1 DAY)) AS DATE) AS d)""",
    "station_history": _with(_HIST) + "SELECT * FROM hist",
    "latest_station_versions": _with(_HIST)
    + "SELECT file_name, line_no, coop_id, begin_date, end_date, lat, lon FROM latest",
    "station_master": _with(_HIST) + "SELECT * FROM master",
    "station_master_ties": _with(_HIST)
    + "SELECT station, count(*) AS versions FROM master GROUP BY station HAVING count(*) > 1",
    "observations_outside_history": _with(_HIST) + """
SELECT DISTINCT station, read_date FROM daily_obs d
WHERE station IN (SELECT coop_id FROM hist WHERE coop_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.coop_id = d.station AND h.begin_date <= d.read_date
                  AND (h.end_date IS NULL OR h.end_date >= d.read_date))""",
    "hourly_range": """
SELECT * FROM hourly_obs
WHERE station BETWEEN (SELECT min(station) FROM hourly_obs) AND (SELECT max(station) FROM hourly_obs)
  AND period BETWEEN (SELECT min(period) FROM hourly_obs) AND (SELECT max(period) FROM hourly_obs)""",
    "export_fixed_width_lines": """
WITH h AS (SELECT station, read_date, read_hour, amount,
                  CASE WHEN flag1 IS NULL OR flag1 = '' THEN ' ' ELSE flag1 END AS flag1,
                  CASE WHEN flag2 IS NULL OR flag2 = '' THEN ' ' ELSE flag2 END AS flag2 FROM (SELECT DISTINCT * FROM hourly_obs)
           WHERE read_hour IS NOT NULL AND amount IS NOT NULL),
t AS (SELECT station, read_date, count(*) AS c,
             string_agg(printf('%04d', read_hour) || ' ' || printf('%05d', amount) || flag1 || flag2, ''
                        ORDER BY read_hour, amount, flag1, flag2) AS txt FROM h GROUP BY 1, 2)
SELECT d.station, d.read_date,
  'HPD' || d.station || '00HPCP' || d.units || strftime(d.read_date, '%Y') || strftime(d.read_date, '%m') || '00'
  || strftime(d.read_date, '%d') || printf('%03d', coalesce(t.c, 0) + 1) || coalesce(t.txt, '')
  || '2500 ' || printf('%05d', d.amount)
  || CASE WHEN d.flag1 IS NULL OR d.flag1 = '' THEN ' ' ELSE d.flag1 END
  || CASE WHEN d.flag2 IS NULL OR d.flag2 = '' THEN ' ' ELSE d.flag2 END AS value
FROM (SELECT DISTINCT * FROM daily_obs) d LEFT JOIN t ON t.station = d.station AND t.read_date = d.read_date""",
    "merge_resent_observations": _with(_WINNERS) + """,
lined AS (
  SELECT w.station, w.read_date, w.state_code, w.units, g.amount, g.flag1, g.flag2,
         strftime(w.read_date, '%Y-%m') AS period, 'line' AS source
  FROM win w JOIN grp g ON g.file_name = w.file_name AND g.line_no = w.line_no AND g.g = w.n - 1)
SELECT * FROM lined
UNION ALL
SELECT DISTINCT station, read_date, state_code, units, amount, flag1, flag2, period, 'loaded'
FROM daily_obs o
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.station = o.station AND w.read_date = o.read_date)""",
}

_OBSERVED = """
obs_days AS (
  SELECT station, read_date FROM daily_obs
  UNION SELECT station, read_date FROM valid
)"""

QUERIES.update({
    "field_parse_failures": _with(_HIST) + """
SELECT r.file_name, r.line_no, f.field, f.raw_value
FROM raw r
JOIN hist h ON h.file_name = r.file_name AND h.line_no = r.line_no
CROSS JOIN LATERAL (VALUES
  ('begin_date', r.begin_date, h.begin_date IS NULL),
  ('end_date', r.end_date, h.end_date IS NULL),
  ('elev_ground', r.elev_ground, h.elev_ground IS NULL),
  ('elev_barom', r.elev_barom, h.elev_barom IS NULL),
  ('lat', r.lat, h.lat IS NULL),
  ('lon', r.lon, h.lon IS NULL),
  ('utc_offset', r.utc_offset, h.utc_offset IS NULL)) AS f(field, raw_value, failed)
WHERE f.raw_value IS NOT NULL AND f.failed""",
    "observed_without_history": _with(_CLASSIFIED, _HIST, _OBSERVED) + """
SELECT station, min(read_date) AS first_date, max(read_date) AS last_date, count(DISTINCT read_date) AS days
FROM obs_days o
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.coop_id = o.station)
GROUP BY station""",
    "history_never_observed": _with(_CLASSIFIED, _HIST, _OBSERVED) + """
SELECT coop_id, count(*) AS versions, max(begin_date) AS latest_begin
FROM hist h WHERE coop_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM obs_days o WHERE o.station = h.coop_id)
GROUP BY coop_id""",
    "load_station_master": _with(_CLASSIFIED, _HIST, _OBSERVED) + """
SELECT DISTINCT coop_id AS station, state, nws_st_code, fips_country_code, elev_ground, lat, lon,
       utc_offset, county_fips_code
FROM latest WHERE coop_id IN (SELECT station FROM obs_days)""",
    "station_version_asof": _with(_HIST) + """,
eff AS (
  SELECT d.*, h.begin_date AS version_begin, h.lat, h.lon, h.elev_ground
  FROM (SELECT DISTINCT * FROM daily_obs) d
  LEFT JOIN hist h ON h.coop_id = d.station AND h.begin_date <= d.read_date
       AND (h.end_date IS NULL OR h.end_date >= d.read_date)
)
SELECT station, read_date, amount, flag1, version_begin, lat, lon, elev_ground
FROM eff e
WHERE version_begin IS NULL
   OR version_begin = (SELECT max(x.begin_date) FROM hist x WHERE x.coop_id = e.station
                       AND x.begin_date <= e.read_date AND (x.end_date IS NULL OR x.end_date >= e.read_date))""",
    "station_relocations": _with(_HIST) + """,
v AS (SELECT DISTINCT coop_id, begin_date, lat, lon FROM hist
      WHERE coop_id IS NOT NULL AND begin_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT c.coop_id, c.begin_date, p.lat AS prev_lat, p.lon AS prev_lon, c.lat, c.lon,
       2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(c.lat - p.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)))) AS distance_km
FROM v c JOIN v p ON p.coop_id = c.coop_id
 AND p.begin_date = (SELECT max(begin_date) FROM v x WHERE x.coop_id = c.coop_id AND x.begin_date < c.begin_date)
WHERE p.lat <> c.lat OR p.lon <> c.lon""",
    "load_calendar_and_states": _with(_CLASSIFIED) + """,
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT read_date AS d FROM daily_obs UNION ALL SELECT read_date FROM valid))
SELECT CAST(d - DATE '0001-01-01' + 1 AS INTEGER) AS id, strftime(d, '%Y-%m-%d') AS iso_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, strftime(d, '%Y-%m') AS period
FROM (SELECT CAST(unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS DATE) AS d)""",
    "write_partitioned_tables": _with(_WINNERS) + """
SELECT 'hourly' AS table_name, CAST(year(read_date) AS INTEGER) AS year, CAST(sum(n - 1) AS BIGINT) AS row_count
FROM win GROUP BY 2 HAVING sum(n - 1) > 0
UNION ALL
SELECT 'daily', CAST(year(read_date) AS INTEGER), count(*) FROM win GROUP BY 2""",
    "restart_interrupted_load": _with(_CLASSIFIED) + """
SELECT f.file_name, f.first_received, coalesce(c.lines, 0) AS lines, coalesce(c.valid_lines, 0) AS valid_lines,
       coalesce(c.rejected_lines, 0) AS rejected_lines, CAST(coalesce(c.hourly_rows, 0) AS BIGINT) AS hourly_rows
FROM (SELECT file_name, min(received_at) AS first_received FROM gauge_lines GROUP BY 1) f
LEFT JOIN (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
                  sum(n - 1) FILTER (WHERE reason IS NULL) AS hourly_rows
           FROM classified GROUP BY 1) c USING (file_name)""",
    "changed_days_audit": _with(_WINNERS) + """,
vers AS (
  SELECT v.station, v.read_date, v.file_name, v.line_no, g.amount, g.flag1
  FROM valid v JOIN grp g ON g.file_name = v.file_name AND g.line_no = v.line_no AND g.g = v.n - 1
),
neww AS (
  SELECT w.station, w.read_date, w.file_name, w.line_no, v.amount AS new_amount, v.flag1 AS new_flag1
  FROM win w JOIN vers v ON v.file_name = w.file_name AND v.line_no = w.line_no
),
old AS (
  SELECT DISTINCT v.station, v.read_date, v.file_name AS old_source, v.amount AS old_amount, v.flag1 AS old_flag1
  FROM vers v JOIN neww n ON n.station = v.station AND n.read_date = v.read_date
  WHERE (v.file_name, v.line_no) <> (n.file_name, n.line_no)
  UNION
  SELECT o.station, o.read_date, 'loaded', o.amount, o.flag1
  FROM daily_obs o JOIN neww n ON n.station = o.station AND n.read_date = o.read_date
)
SELECT o.station, o.read_date, o.old_source, o.old_amount, o.old_flag1, n.new_amount, n.new_flag1
FROM old o JOIN neww n ON n.station = o.station AND n.read_date = o.read_date
WHERE o.old_amount IS DISTINCT FROM n.new_amount OR o.old_flag1 IS DISTINCT FROM n.new_flag1""",
    "audit_load_counts": _with(_WINNERS) + r""",
fy AS (
  SELECT c.*, CAST(nullif(regexp_extract(regexp_extract(file_name, '([^/\\]*)$', 1), '([0-9]{4})\.(txt|dat)$', 1), '') AS INTEGER) AS year
  FROM classified c
),
f AS (SELECT year, count(*) FILTER (WHERE reason IS NULL) AS file_lines,
             coalesce(sum(n - 1) FILTER (WHERE reason IS NULL), 0) AS file_hourly,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM fy GROUP BY year),
t AS (SELECT year(read_date) AS year, count(*) AS daily_rows, sum(n - 1) AS hourly_rows FROM win GROUP BY 1),
allrows AS (
  SELECT coalesce(f.year, t.year) AS year, coalesce(file_lines, 0) AS file_lines,
         coalesce(file_hourly, 0) AS file_hourly, coalesce(rejected, 0) AS rejected,
         coalesce(daily_rows, 0) AS daily_rows, coalesce(hourly_rows, 0) AS hourly_rows
  FROM f FULL OUTER JOIN t ON f.year = t.year
),
yrs AS (SELECT unnest(range((SELECT min(year) FROM allrows), (SELECT max(year) FROM allrows) + 1)) AS year),
out AS (
  SELECT CAST(y.year AS INTEGER) AS year, coalesce(file_lines, 0) AS file_lines, coalesce(file_hourly, 0) AS file_hourly,
         coalesce(rejected, 0) AS rejected, coalesce(daily_rows, 0) AS daily_rows, coalesce(hourly_rows, 0) AS hourly_rows
  FROM yrs y LEFT JOIN allrows a ON a.year = y.year
  UNION ALL
  SELECT NULL, sum(file_lines), sum(file_hourly), sum(rejected), sum(daily_rows), sum(hourly_rows) FROM allrows
)
SELECT year, CAST(file_lines AS BIGINT) AS file_lines, CAST(file_hourly AS BIGINT) AS file_hourly,
       CAST(rejected AS BIGINT) AS rejected, CAST(daily_rows AS BIGINT) AS daily_rows,
       CAST(hourly_rows AS BIGINT) AS hourly_rows,
       CAST(daily_rows - file_lines AS BIGINT) AS daily_diff, CAST(hourly_rows - file_hourly AS BIGINT) AS hourly_diff
FROM out""",
    "station_identity_groups": "WITH RECURSIVE" + _with(_HIST)[4:] + """,
ids AS (
  SELECT row_number() OVER () AS rid, coop_id, ncdcstn_id, ghcnd_id FROM hist
),
edges AS (
  SELECT a.rid AS a, b.rid AS b FROM ids a JOIN ids b
    ON a.coop_id = b.coop_id OR a.ncdcstn_id = b.ncdcstn_id OR a.ghcnd_id = b.ghcnd_id
),
reach AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
comp AS (SELECT a AS rid, min(b) AS root FROM reach GROUP BY a),
coops AS (SELECT DISTINCT i.coop_id, c.root FROM ids i JOIN comp c ON c.rid = i.rid WHERE i.coop_id IS NOT NULL),
g AS (SELECT root, min(coop_id) AS group_id, count(DISTINCT coop_id) AS group_size FROM coops GROUP BY root)
SELECT DISTINCT c.coop_id, g.group_id, g.group_size FROM coops c JOIN g USING (root)""",
    "nearest_stations": _with(_HIST) + """,
pos AS (
  SELECT station, arg_min(lat, (lat, lon)) AS lat, arg_min(lon, (lat, lon)) AS lon
  FROM master WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY station
),
pairs AS (
  SELECT a.station, b.station AS neighbor,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM pos a JOIN pos b ON a.station <> b.station
)
SELECT station, CAST(rank AS INTEGER) AS rank, neighbor, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbor) AS rank FROM pairs)
WHERE rank <= 5""",
})
