change_lines AS (
  SELECT value, min(change_offset) AS change_offset
  FROM db_changes WHERE value IS NOT NULL GROUP BY value
),
change_json AS (
  SELECT change_offset, j FROM (
    SELECT change_offset, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM change_lines)
  WHERE json_type(j) = 'OBJECT'
),
records AS (
  SELECT change_offset, j->>'$.database' AS database, j->>'$.table' AS table_name,
         j->>'$.type' AS type, CAST(j->>'$.ts' AS BIGINT) AS ts, j->'$.data' AS data,
         j->'$.old' AS old
  FROM change_json
  WHERE json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.type') = 'VARCHAR'
    AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.data') = 'OBJECT'
),
shop AS (SELECT * FROM records WHERE database = 'shop_db')
