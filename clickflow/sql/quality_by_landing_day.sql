-- with: per_file_quality_report
WITH landed AS (
  SELECT source_file, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landing_date FROM raw_events GROUP BY source_file
), g AS (
  SELECT l.landing_date, count(*) AS files, sum(p.raw_rows) AS raw_rows, sum(p.clean_rows) AS clean_rows,
         count(*) FILTER (WHERE NOT p.passed) AS failed_files
  FROM per_file_quality_report p JOIN landed l ON p.source_file = l.source_file GROUP BY l.landing_date
)
SELECT landing_date, CAST(files AS BIGINT) AS files, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CASE WHEN raw_rows = 0 THEN 0.0
            ELSE CAST((20000 * (raw_rows - clean_rows) + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10000 END AS rows_dropped_pct,
       CAST(failed_files AS BIGINT) AS failed_files
FROM g
