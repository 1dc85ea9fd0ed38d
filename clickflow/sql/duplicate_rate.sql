WITH c AS (
  SELECT count(*) AS n, count(DISTINCT coalesce(event_id, chr(0) || 'null')) AS d FROM raw_events
)
SELECT CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_keys,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * (n - d) + n) // (2 * n) AS DOUBLE) / 10000 END AS duplicate_rate
FROM c
