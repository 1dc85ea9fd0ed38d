WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_type IS NOT NULL
                          AND event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')) AS k
  FROM raw_events
)
SELECT CAST(n AS BIGINT) AS rows, CAST(k AS BIGINT) AS invalid_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 10000 END AS invalid_event_type_rate
FROM c
