SELECT event_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (user_id, session_id, event_type, product_id, category, price, event_timestamp,
                            event_date, year, month, day)) AS BIGINT) AS versions,
       CAST(count(DISTINCT event_date) AS BIGINT) AS days
FROM warehouse_events GROUP BY event_id HAVING count(*) > 1
