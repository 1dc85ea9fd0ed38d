-- with: clean_events
WITH stored AS (
  SELECT event_id, count(*) AS n FROM warehouse_events GROUP BY event_id
), single AS (
  SELECT w.* FROM warehouse_events w JOIN stored s ON w.event_id IS NOT DISTINCT FROM s.event_id WHERE s.n = 1
), changed AS (
  SELECT c.event_id, list_filter([
           CASE WHEN c.category IS DISTINCT FROM w.category THEN 'category' END,
           CASE WHEN c.event_timestamp IS DISTINCT FROM w.event_timestamp THEN 'event_timestamp' END,
           CASE WHEN c.event_type IS DISTINCT FROM w.event_type THEN 'event_type' END,
           CASE WHEN c.price IS DISTINCT FROM w.price THEN 'price' END,
           CASE WHEN c.product_id IS DISTINCT FROM w.product_id THEN 'product_id' END,
           CASE WHEN c.session_id IS DISTINCT FROM w.session_id THEN 'session_id' END,
           CASE WHEN c.user_id IS DISTINCT FROM w.user_id THEN 'user_id' END], lambda x: x IS NOT NULL) AS names
  FROM clean_events c JOIN single w ON c.event_id IS NOT DISTINCT FROM w.event_id
)
SELECT event_id, 'repeated' AS status, CAST(n AS BIGINT) AS warehouse_rows, CAST([] AS VARCHAR[]) AS changed_columns
FROM stored WHERE n > 1
UNION ALL
SELECT event_id, 'missing', 0, [] FROM clean_events c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.event_id IS NOT DISTINCT FROM c.event_id)
UNION ALL
SELECT event_id, 'extra', 1, [] FROM single w
WHERE NOT EXISTS (SELECT 1 FROM clean_events c WHERE c.event_id IS NOT DISTINCT FROM w.event_id)
UNION ALL
SELECT event_id, 'changed', 1, names FROM changed WHERE len(names) > 0
