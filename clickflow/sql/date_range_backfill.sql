WITH in_range AS (
  SELECT * FROM raw_events
  WHERE CAST(timezone('UTC',
          CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
               THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                  ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS DATE)
        BETWEEN DATE '2026-06-03' AND DATE '2026-06-05'
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                 ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts
  FROM in_range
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
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp,
       event_date, year, month, day
FROM warehouse_events WHERE event_date NOT BETWEEN DATE '2026-06-03' AND DATE '2026-06-05'
UNION ALL
SELECT k.event_id, k.user_id, k.session_id, k.event_type, k.product_id, k.category,
       coalesce(k.price, p.m, (SELECT m FROM bm)), k.ts,
       CAST(timezone('UTC', k.ts) AS DATE), CAST(year(timezone('UTC', k.ts)) AS INTEGER),
       CAST(month(timezone('UTC', k.ts)) AS INTEGER), CAST(day(timezone('UTC', k.ts)) AS INTEGER)
FROM kept k LEFT JOIN pm p ON k.product_id = p.product_id
