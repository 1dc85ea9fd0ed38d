WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                 ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts
  FROM raw_events
), tagged AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user' WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN event_type IS NULL OR event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
                   THEN 'invalid_event_type' END AS reason
  FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY landed_at DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                    event_type DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST,
                    price DESC NULLS LAST, event_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL
)
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp, source_file, landed_at, reason
FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp, source_file, landed_at,
       'duplicate'
FROM ranked WHERE rn > 1
