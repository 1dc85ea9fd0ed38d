-- with: daily_active_users
SELECT * FROM daily_active_users ORDER BY event_date LIMIT 10
