-- Product, platform, region, department, export type, date and exchange rate
-- parsed from the name of each data file.
WITH catalog AS (
    SELECT file_id, path, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), data_files AS (
    SELECT file_id, file_name FROM catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), parts AS (
    SELECT file_id,
           string_split(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM data_files
), meta AS (
    SELECT file_id, p,
           len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+') AS has_meta
    FROM parts
), named AS (
    SELECT file_id,
           CASE WHEN has_meta THEN p[1] END AS product,
           CASE WHEN has_meta THEN p[2] END AS platform,
           CASE WHEN has_meta THEN p[3] END AS region,
           CASE WHEN has_meta THEN p[4] END AS department,
           CASE WHEN has_meta THEN p[5] END AS export_type,
           CASE WHEN has_meta AND len(p) >= 8
                THEN CAST(try_strptime(p[6] || '-' || p[7] || '-' || p[8], '%Y-%m-%d') AS DATE) END AS file_date
    FROM meta
)
SELECT n.file_id, n.product, n.platform, n.region, n.department, n.export_type, n.file_date,
       coalesce((SELECT r.rate FROM fx_rates r WHERE contains(n.region, r.region) ORDER BY r.priority LIMIT 1), 6.0)
           AS fx_rate
FROM named n
