-- Data files whose name holds a range around 2025-10-30, that day, or no date.
WITH catalog AS (
    SELECT file_id, path, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), data_files AS (
    SELECT file_id, path, file_name FROM catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), runs AS (
    -- Date-shaped runs not touching other digits, in order of position.
    SELECT file_id, path,
           list_filter(
               list_transform(range(1, len(file_name) + 1), lambda i:
                   CASE WHEN (i = 1 OR NOT regexp_full_match(substr(file_name, i - 1, 1), '\d'))
                             AND regexp_full_match(substr(file_name, i, 10), '\d{4}-\d{2}-\d{2}|\d{4}_\d{2}_\d{2}')
                             AND NOT regexp_full_match(substr(file_name, i + 10, 1), '\d')
                        THEN CAST(try_strptime(replace(replace(substr(file_name, i, 10), '-', ''), '_', ''), '%Y%m%d') AS DATE)
                        WHEN (i = 1 OR NOT regexp_full_match(substr(file_name, i - 1, 1), '\d'))
                             AND regexp_full_match(substr(file_name, i, 8), '\d{8}')
                             AND NOT regexp_full_match(substr(file_name, i + 8, 1), '\d')
                        THEN CAST(try_strptime(substr(file_name, i, 8), '%Y%m%d') AS DATE)
                   END),
               lambda d: d IS NOT NULL) AS dates
    FROM data_files
), judged AS (
    SELECT file_id, path,
           CASE WHEN len(dates) >= 2
                THEN CASE WHEN DATE '2025-10-30' BETWEEN least(dates[1], dates[2]) AND greatest(dates[1], dates[2])
                          THEN 'range' END
                WHEN len(dates) = 1 THEN CASE WHEN dates[1] = DATE '2025-10-30' THEN 'date' END
                ELSE 'undated' END AS reason
    FROM runs
)
SELECT file_id, path, reason FROM judged WHERE reason IS NOT NULL
