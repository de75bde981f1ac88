log_lines AS (
  SELECT value, min(log_offset) AS log_offset
  FROM app_log WHERE value IS NOT NULL GROUP BY value
),
log_json AS (
  SELECT log_offset, j FROM (
    SELECT log_offset, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM log_lines)
  WHERE json_type(j) = 'OBJECT'
),
events AS (
  SELECT log_offset,
         j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar,
         j->>'$.common.ba' AS ba, j->>'$.common.ch' AS ch, j->>'$.common.is_new' AS is_new,
         j->>'$.common.md' AS md, j->>'$.common.os' AS os, j->>'$.common.vc' AS vc,
         j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
         j->>'$.page.item' AS item, j->>'$.page.item_type' AS item_type,
         j->>'$.page.source_type' AS source_type,
         CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
              THEN CAST(j->>'$.page.during_time' AS BIGINT) END AS during_time,
         coalesce(json_type(j, '$.start') = 'OBJECT', false) AS has_start,
         coalesce(json_type(j, '$.page') = 'OBJECT', false)
           AND NOT coalesce(json_type(j, '$.start') = 'OBJECT', false) AS has_page,
         coalesce(json_type(j, '$.err') = 'OBJECT', false) AS has_err,
         j,
         CAST(j->>'$.ts' AS BIGINT) AS ts,
         DATE '1970-01-01' + CAST(floor((CAST(j->>'$.ts' AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
  FROM log_json
  WHERE json_type(j, '$.common') = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
),
first_visit AS (
  SELECT mid, ts AS first_ts, is_new AS first_is_new,
         day - (CASE WHEN is_new = '1' THEN 0 ELSE 1 END) AS first_visit_day
  FROM (SELECT mid, ts, day, is_new,
               row_number() OVER (PARTITION BY mid ORDER BY ts, log_offset) AS rn
        FROM events)
  WHERE rn = 1
),
repaired AS (
  SELECT e.log_offset, e.mid, e.uid, e.ar, e.ba, e.ch,
         CASE WHEN e.is_new = '1' AND e.day <> f.first_visit_day THEN '0' ELSE e.is_new END AS is_new,
         e.is_new AS is_new_raw,
         e.md, e.os, e.vc, e.page_id, e.last_page_id, e.item, e.item_type, e.source_type,
         e.during_time, e.has_start, e.has_page, e.has_err, e.j, e.ts, e.day
  FROM events e JOIN first_visit f ON e.mid IS NOT DISTINCT FROM f.mid
),
pages AS (
  SELECT log_offset, mid, uid, ar, ba, ch, is_new, md, os, vc, page_id, last_page_id, item,
         item_type, source_type, during_time, ts, day, j
  FROM repaired WHERE has_page
)
