"""SQL fragments shared by the independent SQL statements of the jobs' results.

They are written for DuckDB over views named like the tables, and exist so the
test suite can compare each job with an independent statement of its result.
"""

# Event day of a row: first 8 characters of date_added as a valid yyyyMMdd date.
EVENT_DAY_SQL = (
    "CASE WHEN regexp_matches(date_added, '^[0-9]{8}') "
    "THEN CAST(try_strptime(substr(date_added, 1, 8), '%Y%m%d') AS DATE) END"
)

MEETING_CODES_SQL = "('036', '038', '043', '044')"
GROUPS_SQL = "('NZL', 'AUS', 'GBR', 'USA', 'CAN')"

# Days of the default calendar: (slice_start, day) for 2 blocks x 36 slices x 5 days.
DEFAULT_CAL_DAYS_SQL = """
SELECT DISTINCT
  CAST(DATE '2020-05-30' - CAST(b * 365 + i * 5 + 4 AS INTEGER) AS DATE) AS slice_start,
  CAST(DATE '2020-05-30' - CAST(b * 365 + i * 5 + j AS INTEGER) AS DATE) AS day
FROM range(2) tb(b), range(36) ti(i), range(5) tj(j)
"""

# Daily counts of listed groups over the default calendar's file days.
DEFAULT_DAILY_SQL = f"""
SELECT day, actor1_country_code AS grp,
       CAST(SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(COUNT(*) AS BIGINT) AS total,
       SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events
      WHERE file_day IN (SELECT day FROM ({DEFAULT_CAL_DAYS_SQL})))
WHERE actor1_country_code IN {GROUPS_SQL} AND day IS NOT NULL
GROUP BY 1, 2
"""

# Slice means of the default analysis.
DEFAULT_MEANS_SQL = f"""
SELECT c.slice_start, d.grp, AVG(d.prevalence) AS mean_prevalence, CAST(COUNT(*) AS INTEGER) AS n_days
FROM ({DEFAULT_DAILY_SQL}) d JOIN ({DEFAULT_CAL_DAYS_SQL}) c ON d.day = c.day
GROUP BY 1, 2
"""
