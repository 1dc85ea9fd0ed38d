-- with: clean_events
SELECT e.product_id, e.category AS event_category, c.category AS catalog_category, CAST(count(*) AS BIGINT) AS events
FROM clean_events e JOIN product_catalog c ON e.product_id = c.product_id
WHERE e.category IS NULL OR e.category <> c.category
GROUP BY 1, 2, 3
