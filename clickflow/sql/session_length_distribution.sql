-- with: session_summary_derived
SELECT CAST(session_start AS DATE) AS session_date,
       CAST(CASE WHEN session_duration_sec >= 3600 THEN 3600 WHEN session_duration_sec >= 1800 THEN 1800
                 WHEN session_duration_sec >= 900 THEN 900 WHEN session_duration_sec >= 300 THEN 300
                 WHEN session_duration_sec >= 60 THEN 60 ELSE 0 END AS BIGINT) AS duration_from_sec,
       CAST(CASE WHEN event_count >= 20 THEN 20 WHEN event_count >= 10 THEN 10 WHEN event_count >= 5 THEN 5
                 WHEN event_count >= 2 THEN 2 ELSE 1 END AS BIGINT) AS events_from,
       CAST(count(*) AS BIGINT) AS sessions
FROM session_summary_derived GROUP BY ALL
