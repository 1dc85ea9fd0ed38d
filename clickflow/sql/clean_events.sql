WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                 ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts
  FROM raw_events
), valid AS (
  SELECT * FROM parsed
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY landed_at DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                    event_type DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST,
                    price DESC NULLS LAST, event_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM valid
), kept AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), product_median AS (
  SELECT product_id, quantile_disc(price, 0.5) AS m FROM kept
  WHERE price IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
), batch_median AS (
  SELECT quantile_disc(price, 0.5) AS m FROM kept WHERE price IS NOT NULL
)
SELECT k.event_id, k.user_id, k.session_id, k.event_type, k.product_id, k.category,
       coalesce(k.price, p.m, (SELECT m FROM batch_median)) AS price,
       k.ts AS event_timestamp, k.source_file, k.landed_at,
       CAST(timezone('UTC', k.ts) AS DATE) AS event_date,
       CAST(year(timezone('UTC', k.ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', k.ts)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', k.ts)) AS INTEGER) AS day
FROM kept k LEFT JOIN product_median p ON k.product_id = p.product_id
