-- with: clean_events
WITH r AS (
  SELECT count(*) AS n, count(DISTINCT coalesce(event_id, chr(0) || 'null')) AS keys,
         count(*) FILTER (WHERE event_type IS NOT NULL
                          AND event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')) AS invalid,
         count(*) FILTER (WHERE user_id IS NULL) AS nu, count(*) FILTER (WHERE event_timestamp IS NULL) AS nt,
         count(*) FILTER (WHERE price IS NULL) AS np, count(*) FILTER (WHERE product_id IS NULL) AS nr
  FROM raw_events
), c AS (
  SELECT count(*) AS m, count(*) FILTER (WHERE user_id IS NULL) AS cu, count(*) FILTER (WHERE event_timestamp IS NULL) AS ct,
         count(*) FILTER (WHERE price IS NULL) AS cp
  FROM clean_events
), q AS (
  SELECT *,
         CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * (n - m) + n) // (2 * n) AS DOUBLE) / 10000 END AS dropped_pct,
         CASE WHEN m = 0 THEN 0.0 ELSE CAST((20000 * cu + m) // (2 * m) AS DOUBLE) / 10000 END AS ru,
         CASE WHEN m = 0 THEN 0.0 ELSE CAST((20000 * ct + m) // (2 * m) AS DOUBLE) / 10000 END AS rt,
         CASE WHEN m = 0 THEN 0.0 ELSE CAST((20000 * cp + m) // (2 * m) AS DOUBLE) / 10000 END AS rp
  FROM r, c
)
SELECT CAST(NULL AS VARCHAR) AS run_timestamp, CAST(n AS BIGINT) AS raw_row_count, CAST(m AS BIGINT) AS clean_row_count,
       CAST(n - m AS BIGINT) AS rows_dropped, dropped_pct AS rows_dropped_pct,
       MAP {'user_id': CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * nu + n) // (2 * n) AS DOUBLE) / 10000 END,
            'event_timestamp': CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * nt + n) // (2 * n) AS DOUBLE) / 10000 END,
            'price': CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * np + n) // (2 * n) AS DOUBLE) / 10000 END,
            'product_id': CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * nr + n) // (2 * n) AS DOUBLE) / 10000 END} AS null_rates_raw,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * (n - keys) + n) // (2 * n) AS DOUBLE) / 10000 END AS duplicate_rate_raw,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * invalid + n) // (2 * n) AS DOUBLE) / 10000 END AS invalid_event_type_rate_raw,
       CAST([] AS VARCHAR[]) AS missing_columns, CAST([] AS VARCHAR[]) AS unexpected_columns, false AS drift_detected,
       MAP {'user_id': ru, 'event_timestamp': rt, 'price': rp} AS null_rates_clean,
       dropped_pct <= 0.25 AND greatest(ru, rt, rp) = 0.0 AS passed
FROM q
