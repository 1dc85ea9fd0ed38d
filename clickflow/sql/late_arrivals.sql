-- with: clean_events
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - event_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM clean_events GROUP BY 1, 2
