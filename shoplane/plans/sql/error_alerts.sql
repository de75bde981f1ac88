-- uses: events
WITH RECURSIVE errors AS (
  SELECT log_offset, vc, mid, TRY_CAST(j->>'$.err.error_code' AS BIGINT) AS error_code, ts
  FROM events WHERE has_err
), alerts AS (
  SELECT vc, min((ts, log_offset)) AS a FROM errors GROUP BY vc
  UNION ALL
  SELECT x.vc, (SELECT min((e.ts, e.log_offset)) FROM errors e
                WHERE e.vc IS NOT DISTINCT FROM x.vc AND e.ts >= x.a[1] + 86400000)
  FROM alerts x WHERE x.a IS NOT NULL
), spans AS (
  SELECT vc, a, lead(a) OVER (PARTITION BY vc ORDER BY a) AS upto FROM alerts WHERE a IS NOT NULL
)
SELECT s.a[2] AS log_offset, s.vc, s.a[1] AS ts, count(*) AS error_ct,
       count(DISTINCT e.mid) AS device_ct, count(DISTINCT e.error_code) AS code_ct
FROM spans s JOIN errors e ON e.vc IS NOT DISTINCT FROM s.vc AND (e.ts, e.log_offset) >= s.a
  AND (s.upto IS NULL OR (e.ts, e.log_offset) < s.upto)
GROUP BY s.vc, s.a
