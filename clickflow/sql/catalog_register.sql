-- with: clean_events
SELECT year, month, day, CAST(count(*) AS BIGINT) AS rows FROM clean_events GROUP BY 1, 2, 3
