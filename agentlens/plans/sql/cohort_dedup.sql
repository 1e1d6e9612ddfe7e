-- One first-pay LTV row per cohort day, platform and agent: the mean of each age over repeats.
WITH catalog AS (
    SELECT file_id, path, header, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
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
), file_meta AS (
    SELECT file_id, CASE WHEN len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+') THEN p[2] END AS file_platform
    FROM parts
), std_fpltv AS (
    SELECT r.row_id, r.file_id, CASE WHEN regexp_full_match(regexp_replace(translate(r.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(r.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS cohort_date,
           coalesce(f.file_platform, nullif(regexp_replace(r.platform_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS platform,
           TRY_CAST(nullif(regexp_extract(regexp_replace(translate(r.agent_id_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(\d+)(\.0)?$', 1), '') AS BIGINT) AS agent_id,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d1,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d2,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d3,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d7,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d14,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d15,
           CASE WHEN regexp_matches(regexp_replace(r.ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                THEN CAST(regexp_extract(regexp_replace(r.ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ltv_d30
    FROM fpltv_rows r
    LEFT JOIN file_meta f USING (file_id)
)
SELECT cohort_date, platform, agent_id, avg(ltv_d1) AS ltv_d1, avg(ltv_d2) AS ltv_d2, avg(ltv_d3) AS ltv_d3, avg(ltv_d7) AS ltv_d7, avg(ltv_d14) AS ltv_d14, avg(ltv_d15) AS ltv_d15, avg(ltv_d30) AS ltv_d30, count(*) AS lines
FROM std_fpltv
WHERE cohort_date IS NOT NULL
GROUP BY cohort_date, platform, agent_id
