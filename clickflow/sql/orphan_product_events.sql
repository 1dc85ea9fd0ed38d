-- with: clean_events
SELECT product_id, CAST(count(*) AS BIGINT) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM clean_events
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
