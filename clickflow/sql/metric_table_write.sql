-- with: session_summary, daily_active_users, category_performance
SELECT 'session_summary' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM session_summary
UNION ALL
SELECT 'daily_active_users', CAST(count(*) AS BIGINT) FROM daily_active_users
UNION ALL
SELECT 'category_performance', CAST(count(*) AS BIGINT) FROM category_performance
