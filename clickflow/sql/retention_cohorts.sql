-- with: clean_events
WITH days AS (
  SELECT DISTINCT user_id, event_date FROM clean_events
), firsts AS (
  SELECT user_id, min(event_date) AS cohort_date FROM days GROUP BY user_id
), sizes AS (
  SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date
), active AS (
  SELECT f.cohort_date, CAST(d.event_date - f.cohort_date AS INTEGER) AS days_since, count(*) AS active_users
  FROM days d JOIN firsts f ON d.user_id = f.user_id GROUP BY 1, 2
)
SELECT a.cohort_date, a.days_since, CAST(a.active_users AS BIGINT) AS active_users, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((20000 * a.active_users + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000 AS retention_rate
FROM active a JOIN sizes s ON a.cohort_date = s.cohort_date
