"""Reference SQL (DuckDB dialect) for the good lines of ``demo_lines``."""

GOOD_DEMO_ROWS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_no) * FROM demo_lines ORDER BY line_no),
j AS (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS v FROM l),
k AS (
  SELECT line_no, v, json_type(v, '$.id') AS tid, json_type(v, '$.createTime') AS tct, json_type(v, '$.age') AS tage,
         json_type(v, '$.name') AS tname, json_type(v, '$.gender') AS tgender, json_type(v, '$.address') AS taddr
  FROM j WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
)
SELECT line_no, v->>'$.id' AS id, v->>'$.name' AS name, TRY_CAST(v->>'$.age' AS INTEGER) AS age,
       v->>'$.gender' AS gender, v->>'$.address' AS address, CAST(v->>'$.createTime' AS BIGINT) AS createTime,
       make_timestamp((CAST(v->>'$.createTime' AS BIGINT) // 1000) * 1000000) AS ts
FROM k
WHERE tid = 'VARCHAR' AND tct IN ('BIGINT', 'UBIGINT')
  AND (tage IS NULL OR tage = 'NULL' OR (tage IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v->>'$.age' AS INTEGER) IS NOT NULL))
  AND coalesce(tname, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(tgender, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(taddr, 'NULL') IN ('NULL', 'VARCHAR')
"""

DEMO_JSON_INGEST_SQL = GOOD_DEMO_ROWS_SQL

POSITIONAL_RENAME_DEMO_SQL = ("SELECT id AS f_id, name AS f_name, age AS f_age, gender AS f_gender, "
                              "address AS f_address FROM (" + GOOD_DEMO_ROWS_SQL + ")")
