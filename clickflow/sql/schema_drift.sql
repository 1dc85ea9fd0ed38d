WITH observed AS (
  SELECT DISTINCT unnest(json_keys(line)) AS k FROM landing_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), expected AS (
  SELECT field_name AS k FROM declared_fields
), lists AS (
  SELECT list_sort(coalesce((SELECT list(k) FROM expected WHERE k NOT IN (SELECT k FROM observed)), [])) AS missing_columns,
         list_sort(coalesce((SELECT list(k) FROM observed WHERE k NOT IN (SELECT k FROM expected)), [])) AS unexpected_columns
)
SELECT missing_columns, unexpected_columns, len(missing_columns) > 0 OR len(unexpected_columns) > 0 AS drift_detected FROM lists
