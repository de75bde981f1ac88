rule_versions AS (
  SELECT CASE WHEN op = 'd' THEN "before" ELSE "after" END AS rule, op, ts_ms,
         row_number() OVER (
           PARTITION BY (CASE WHEN op = 'd' THEN "before" ELSE "after" END).source_table
           ORDER BY ts_ms DESC, binlog_offset DESC) AS rn
  FROM table_process
),
rules AS (
  SELECT rule.source_table AS source_table, rule.sink_table AS sink_table,
         rule.sink_columns AS sink_columns, coalesce(rule.sink_pk, 'id') AS sink_pk
  FROM rule_versions WHERE rn = 1 AND op <> 'd' AND rule.source_table IS NOT NULL
),
dim_lines AS (
  SELECT value, min(change_offset) AS change_offset
  FROM (SELECT change_offset, value FROM db_bootstrap
        UNION ALL SELECT change_offset, value FROM db_changes)
  WHERE value IS NOT NULL GROUP BY value
),
dim_json AS (
  SELECT change_offset, j FROM (
    SELECT change_offset, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM dim_lines)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR'
    AND json_type(j, '$.type') = 'VARCHAR' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.data') = 'OBJECT'
    AND j->>'$.type' NOT IN ('bootstrap-start', 'bootstrap-complete')
),
dim_records AS (
  SELECT r.sink_table, d.j->'$.data'->>r.sink_pk AS id, d.j->>'$.type' AS type,
         CAST(d.j->>'$.ts' AS BIGINT) AS ts, d.change_offset, d.j->'$.data' AS data,
         list_transform(string_split(r.sink_columns, ','), lambda c: trim(c)) AS cols
  FROM dim_json d JOIN rules r ON r.source_table = d.j->>'$.table'
),
dim_cells AS (
  SELECT sink_table, id, ts, change_offset, k AS field, data->>k AS value
  FROM (SELECT *, unnest(json_keys(data)) AS k FROM dim_records WHERE id IS NOT NULL)
  WHERE list_contains(cols, k)
),
dim_latest_cells AS (
  SELECT sink_table, id, field, arg_max(value, (ts, change_offset)) AS value
  FROM dim_cells GROUP BY ALL
),
dims AS (
  SELECT k.sink_table, k.id,
         coalesce(a.attrs, MAP {}::MAP(VARCHAR, VARCHAR)) AS attrs, k.updated_ts
  FROM (SELECT sink_table, id, arg_max(ts, (ts, change_offset)) AS updated_ts
        FROM dim_records WHERE id IS NOT NULL GROUP BY ALL) k
  LEFT JOIN (SELECT sink_table, id,
                    map_from_entries(list({'k': field, 'v': value})) AS attrs
             FROM dim_latest_cells GROUP BY ALL) a
    ON a.sink_table = k.sink_table AND a.id = k.id
)
