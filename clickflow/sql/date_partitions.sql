-- with: parse_timestamps
SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       CAST(year(timezone('UTC', event_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', event_timestamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', event_timestamp)) AS INTEGER) AS day
FROM parse_timestamps
