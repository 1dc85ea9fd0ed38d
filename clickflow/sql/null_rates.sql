WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE user_id IS NULL) AS u, count(*) FILTER (WHERE event_timestamp IS NULL) AS t,
         count(*) FILTER (WHERE price IS NULL) AS p, count(*) FILTER (WHERE product_id IS NULL) AS r
  FROM raw_events
)
SELECT column_name, CASE WHEN n = 0 THEN 0.0 ELSE CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 10000 END AS null_rate
FROM c, (VALUES ('user_id'), ('event_timestamp'), ('price'), ('product_id')) AS v(column_name),
     LATERAL (SELECT CASE column_name WHEN 'user_id' THEN u WHEN 'event_timestamp' THEN t
                                      WHEN 'price' THEN p ELSE r END AS k)
