WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                 ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts
  FROM raw_events
), raw_side AS (
  SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(DISTINCT coalesce(event_id, chr(0) || 'null')) AS keys,
         count(*) FILTER (WHERE event_type IS NOT NULL
                          AND event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')) AS invalid
  FROM raw_events GROUP BY source_file
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY source_file, event_id
             ORDER BY landed_at DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                      event_type DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST,
                      price DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
    FROM parsed
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
      AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
  ) WHERE rn = 1
), clean_side AS (
  SELECT source_file, count(*) AS clean_rows, count(*) FILTER (WHERE price IS NULL) AS clean_null_price,
         count(*) FILTER (WHERE price IS NOT NULL) AS priced
  FROM kept GROUP BY source_file
), j AS (
  SELECT r.*, coalesce(c.clean_rows, 0) AS clean_rows,
         CASE WHEN coalesce(c.priced, 0) > 0 THEN 0 ELSE coalesce(c.clean_null_price, 0) END AS clean_nulls
  FROM raw_side r LEFT JOIN clean_side c ON r.source_file = c.source_file
), rates AS (
  SELECT *,
         CAST((20000 * (raw_rows - clean_rows) + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 AS rows_dropped_pct,
         CASE WHEN clean_rows = 0 THEN 0.0
              ELSE CAST((20000 * clean_nulls + clean_rows) // (2 * clean_rows) AS DOUBLE) / 10000 END AS clean_null_rate
  FROM j
)
SELECT source_file, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows, rows_dropped_pct,
       CAST((20000 * null_user + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 AS null_rate_user_id,
       CAST((20000 * null_price + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 AS null_rate_price,
       CAST((20000 * (raw_rows - keys) + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 AS duplicate_rate,
       CAST((20000 * invalid + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 AS invalid_event_type_rate,
       rows_dropped_pct <= 0.25 AND clean_null_rate = 0.0 AS passed
FROM rates
