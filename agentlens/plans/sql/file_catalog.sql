-- Delivered files that are data exports: spreadsheet extensions only, no lock,
-- hidden, cache-folder, configuration or note files, under downloads/ or named TT-.
WITH f AS (
    SELECT file_id, path, regexp_extract(path, '[^/]*$', 0) AS file_name, size_bytes, modified_at,
           string_split(path, '/') AS segments
    FROM export_files
)
SELECT file_id, path, file_name, size_bytes, modified_at
FROM f
WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
  AND NOT starts_with(file_name, '~$')
  AND NOT starts_with(file_name, '.')
  AND NOT list_has_any(
        segments[1:len(segments) - 1],
        ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
  AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
  AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
