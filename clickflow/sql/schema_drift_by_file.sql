WITH observed AS (
  SELECT DISTINCT source_file, unnest(json_keys(line)) AS k FROM landing_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), files AS (
  SELECT DISTINCT source_file FROM landing_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), missing AS (
  SELECT f.source_file, list(d.field_name) AS m FROM files f CROSS JOIN declared_fields d
  WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.source_file = f.source_file AND o.k = d.field_name)
  GROUP BY f.source_file
), unexpected AS (
  SELECT o.source_file, list(o.k) AS u FROM observed o
  WHERE o.k NOT IN (SELECT field_name FROM declared_fields) GROUP BY o.source_file
)
SELECT f.source_file, list_sort(coalesce(m.m, [])) AS missing_columns, list_sort(coalesce(u.u, [])) AS unexpected_columns,
       len(coalesce(m.m, [])) > 0 OR len(coalesce(u.u, [])) > 0 AS drift_detected
FROM files f LEFT JOIN missing m ON f.source_file = m.source_file LEFT JOIN unexpected u ON f.source_file = u.source_file
