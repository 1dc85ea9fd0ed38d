-- with: clean_events
WITH items AS (
  SELECT DISTINCT session_id, product_id FROM clean_events
  WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
), alone AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS n FROM items GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS sessions
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, sessions, x.n AS sessions_a, y.n AS sessions_b
FROM pairs JOIN alone x ON x.product_id = product_a JOIN alone y ON y.product_id = product_b
