-- Re-deliveries of one export grouped by identity and numbered newest first.
WITH catalog AS (
    SELECT file_id, path, modified_at, regexp_extract(path, '[^/]*$', 0) AS file_name,
           string_split(path, '/') AS segments
    FROM export_files
), data_files AS (
    SELECT file_id, path, modified_at, file_name FROM catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), parts AS (
    SELECT file_id, path, modified_at,
           string_split(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM data_files
), ident AS (
    SELECT file_id, modified_at,
           CASE WHEN len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+')
                THEN regexp_replace(
                         p[1] || '-' || p[2] || '-' || p[3] || '-' || p[4] || '-' || p[5] || '-' ||
                         coalesce(CASE WHEN len(p) >= 8
                                       THEN strftime(try_strptime(p[6] || '-' || p[7] || '-' || p[8], '%Y-%m-%d'), '%Y-%m-%d')
                                  END, ''),
                         '[^\p{L}\p{N}\-_.]', '_', 'g')
                ELSE regexp_replace(path, ' \(\d+\)(\.[^./]*)$', '\1') END AS identity
    FROM parts
)
SELECT file_id, identity,
       CAST(row_number() OVER (PARTITION BY identity ORDER BY modified_at DESC, file_id DESC) AS INTEGER) AS version,
       row_number() OVER (PARTITION BY identity ORDER BY modified_at DESC, file_id DESC) = 1 AS is_current,
       count(*) OVER (PARTITION BY identity) AS deliveries
FROM ident
