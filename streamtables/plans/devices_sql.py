"""Reference SQL (DuckDB dialect) stating what the device-reading jobs return."""

PARSED_READINGS = r"""
WITH r AS (SELECT DISTINCT ON (reading_no) * FROM device_readings ORDER BY reading_no),
t AS (SELECT *, regexp_replace(raw_value, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM r),
p AS (
  SELECT reading_no, device, ts, raw_value,
         CASE WHEN raw_value IS NULL THEN 'missing'
              WHEN s = '' THEN 'empty'
              WHEN NOT regexp_full_match(s, '-?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(s AS HUGEINT) IS NULL OR TRY_CAST(s AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'out_of_range' END AS reason,
         s
  FROM t
),
parsed AS (SELECT reading_no, device, ts, raw_value, CASE WHEN reason IS NULL THEN CAST(s AS INTEGER) END AS value,
                  reason FROM p),
valid AS (SELECT reading_no, device, ts, value FROM parsed WHERE reason IS NULL)
"""

QUARANTINE_READINGS_SQL = PARSED_READINGS + "SELECT reading_no, device, ts, value, reason FROM parsed"

DEVICE_RUNNING_SUM_SQL = PARSED_READINGS + """
SELECT reading_no, device, ts, value,
       sum(value::BIGINT) OVER (PARTITION BY device ORDER BY ts, reading_no ROWS UNBOUNDED PRECEDING) AS running_total
FROM valid
"""

DEVICE_RUNNING_INDEX_SQL = PARSED_READINGS + """
, n AS (SELECT reading_no, device, ts,
               row_number() OVER (PARTITION BY device ORDER BY ts, reading_no) - 1 AS running_index FROM parsed)
SELECT reading_no, device, ts, running_index,
       sum(running_index) OVER (PARTITION BY device ORDER BY ts, reading_no ROWS UNBOUNDED PRECEDING)::BIGINT AS index_sum
FROM n
"""

DEVICE_HOURLY_STATS_SQL = PARSED_READINGS + """
SELECT device, date_trunc('hour', ts) AS hour_start, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, sum(value::BIGINT) AS total
FROM valid GROUP BY 1, 2
"""

SIDE_OUTPUT_SAMPLE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_no) * FROM device_readings ORDER BY reading_no)
SELECT reading_no, device, ts, raw_value FROM r
WHERE (('0x' || substr(md5(CAST(reading_no AS VARCHAR) || ':7'), 1, 8))::UBIGINT) % 5 = 0
"""
