WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                 ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts
  FROM raw_events
), kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY event_id
             ORDER BY landed_at DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                      event_type DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST,
                      price DESC NULLS LAST, event_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM parsed
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
      AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
  ) WHERE rn = 1
), pm AS (
  SELECT product_id, quantile_disc(price, 0.5) AS m FROM kept
  WHERE price IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
), bm AS (
  SELECT quantile_disc(price, 0.5) AS m FROM kept WHERE price IS NOT NULL
)
SELECT k.event_id, k.product_id, coalesce(pm.m, (SELECT m FROM bm)) AS filled_price,
       CASE WHEN pm.m IS NOT NULL THEN 'product' WHEN (SELECT m FROM bm) IS NOT NULL THEN 'batch' ELSE 'none' END AS source
FROM kept k LEFT JOIN pm ON k.product_id = pm.product_id
WHERE k.price IS NULL
