-- with: clean_events
WITH c AS (
  SELECT session_id, product_id, min(event_timestamp) AS first_cart
  FROM clean_events WHERE event_type = 'add_to_cart' GROUP BY session_id, product_id
), p AS (
  SELECT c.session_id, c.product_id, first_cart, min(event_timestamp) AS first_purchase
  FROM c JOIN clean_events e ON e.session_id = c.session_id AND e.product_id = c.product_id
  WHERE event_type = 'purchase' AND event_timestamp >= first_cart GROUP BY ALL
)
SELECT *, CAST(floor(epoch(first_purchase)) - floor(epoch(first_cart)) AS BIGINT) AS latency_sec FROM p
