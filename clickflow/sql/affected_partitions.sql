-- with: clean_events
WITH marked AS (
  SELECT w.year, w.month, w.day,
         EXISTS (SELECT 1 FROM clean_events b WHERE b.event_id IS NOT DISTINCT FROM w.event_id) AS hit
  FROM warehouse_events w
), old AS (
  SELECT year, month, day, count(*) FILTER (WHERE hit) AS replaced_rows, count(*) FILTER (WHERE NOT hit) AS kept_rows
  FROM marked GROUP BY 1, 2, 3
), new AS (
  SELECT year, month, day, count(*) AS batch_rows FROM clean_events GROUP BY 1, 2, 3
), j AS (
  SELECT coalesce(n.year, o.year) AS year, coalesce(n.month, o.month) AS month, coalesce(n.day, o.day) AS day,
         CAST(coalesce(n.batch_rows, 0) AS BIGINT) AS batch_rows, CAST(coalesce(o.replaced_rows, 0) AS BIGINT) AS replaced_rows,
         CAST(coalesce(o.kept_rows, 0) AS BIGINT) AS kept_rows
  FROM new n FULL JOIN old o ON n.year = o.year AND n.month = o.month AND n.day = o.day
)
SELECT *, batch_rows = 0 AND kept_rows = 0 AS emptied FROM j WHERE batch_rows > 0 OR replaced_rows > 0
