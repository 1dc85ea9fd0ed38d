-- with: upsert_events
WITH days AS (SELECT DISTINCT event_date FROM upsert_events),
active AS (SELECT DISTINCT event_date, user_id FROM upsert_events),
counted AS (
  SELECT d.event_date,
         CAST(count(DISTINCT a.user_id) FILTER (WHERE a.event_date = d.event_date) AS BIGINT) AS dau,
         CAST(count(DISTINCT a.user_id) FILTER (WHERE a.event_date > d.event_date - 7) AS BIGINT) AS wau,
         CAST(count(DISTINCT a.user_id) AS BIGINT) AS mau
  FROM days d JOIN active a ON a.event_date <= d.event_date AND a.event_date > d.event_date - 30 GROUP BY d.event_date
)
SELECT event_date, dau, wau, mau, CASE WHEN mau = 0 THEN 0.0 ELSE ((20000 * dau + mau) // (2 * mau)) / 10000.0 END AS stickiness FROM counted
