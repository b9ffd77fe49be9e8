"""Reference SQL (DuckDB dialect) stating what the person-event jobs return."""

DEDUPED_EVENTS = "WITH ev AS (SELECT DISTINCT ON (arrival_no) * FROM person_events ORDER BY arrival_no)\n"

RECENT_PERSON_IDS_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, list(id) OVER (ORDER BY arrival_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_ids
FROM ev
"""

PERSON_AGE_TOTALS_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, age,
       CAST(coalesce(sum(age) OVER w, 0) AS BIGINT) AS id_age_total, count(*) OVER w AS events
FROM ev WINDOW w AS (PARTITION BY id ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PERSON_PREVIOUS_AGE_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, age, lag(age) OVER w AS previous_age, lag(name) OVER w AS previous_name
FROM ev WINDOW w AS (PARTITION BY id ORDER BY arrival_no)
"""

OLDER_OF_PAIR_SQL = DEDUPED_EVENTS + """
, p AS (
  SELECT arrival_no, id, age, lag(arrival_no) OVER w AS p_no, lag(id) OVER w AS p_id, lag(age) OVER w AS p_age,
         row_number() OVER w = 1 AS first
  FROM ev WINDOW w AS (ORDER BY arrival_no)
),
d AS (SELECT *, first OR (age IS NOT NULL AND (p_age IS NULL OR age > p_age)) AS self_wins FROM p)
SELECT arrival_no,
       CASE WHEN self_wins THEN arrival_no ELSE p_no END AS older_arrival_no,
       CASE WHEN self_wins THEN id ELSE p_id END AS older_id,
       CASE WHEN self_wins THEN age ELSE p_age END AS older_age
FROM d
"""

RUNNING_AGE_MAX_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, age, max(age) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS max_age FROM ev
"""

RUNNING_AGE_MIN_MAX_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, age, min(age) OVER w AS min_age, max(age) OVER w AS max_age
FROM ev WINDOW w AS (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING)
"""

PERSON_STATE_SQL = DEDUPED_EVENTS + """
SELECT arrival_no, id, name, age, lag(age) OVER w AS previous_age,
       coalesce(list(age) FILTER (WHERE age IS NOT NULL) OVER w, [])[-5:] AS recent_ages,
       count(*) OVER (PARTITION BY id, name ORDER BY arrival_no) AS name_events,
       min(age) OVER w AS min_age, max(age) OVER w AS max_age
FROM ev WINDOW w AS (PARTITION BY id ORDER BY arrival_no ROWS UNBOUNDED PRECEDING)
"""
