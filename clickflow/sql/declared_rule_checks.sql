-- with: clean_events
WITH failed AS (
  SELECT unnest(['user_id:not_null', 'event_timestamp:not_null', 'price:not_null', 'event_id:unique',
                 'event_type:one_of', 'price:at_least', 'product_id:found_in']) AS rule,
         unnest([user_id IS NULL, event_timestamp IS NULL, price IS NULL, count(*) OVER (PARTITION BY event_id) > 1,
                 event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase'), price < 0 OR isnan(price),
                 product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)]) AS fails
  FROM clean_events
)
SELECT rule, CAST(count(*) AS BIGINT) AS rows_checked, CAST(count(*) FILTER (WHERE fails) AS BIGINT) AS failed_rows,
       count(*) FILTER (WHERE fails) = 0 AS passed
FROM failed GROUP BY rule
