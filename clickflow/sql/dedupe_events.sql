SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp, source_file, landed_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY landed_at DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
                    event_type DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST,
                    price DESC NULLS LAST, event_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM raw_events
) WHERE rn = 1
