-- with: clean_events
WITH c AS (
  SELECT (SELECT count(*) FROM raw_events) AS raw_rows, count(*) AS clean_rows,
         greatest(count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE event_timestamp IS NULL),
                  count(*) FILTER (WHERE price IS NULL)) AS worst
  FROM clean_events
), r AS (
  SELECT CASE WHEN raw_rows = 0 THEN 0.0
              ELSE CAST((20000 * (raw_rows - clean_rows) + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 END AS rows_dropped_pct,
         CASE WHEN clean_rows = 0 THEN 0.0
              ELSE CAST((20000 * worst + clean_rows) // (2 * clean_rows) AS DOUBLE) / 10000 END AS max_clean_null_rate
  FROM c
)
SELECT rows_dropped_pct, max_clean_null_rate, rows_dropped_pct <= 0.25 AND max_clean_null_rate = 0.0 AS passed FROM r
