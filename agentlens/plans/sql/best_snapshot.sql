-- Per snapshot kind and file-name platform, the LTV or retention file covering the
-- most history (span, then latest day, then most lines, then smaller file id).
WITH catalog AS (
    SELECT file_id, path, header, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), data_files AS (
    SELECT file_id, header, lower(file_name) AS n FROM catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), judged AS (
    SELECT file_id,
           CASE WHEN contains(n, 'operation_export') THEN 'ops'
                WHEN contains(n, 'agent_report') OR contains(n, '代理报表') THEN 'agent'
                WHEN contains(n, 'platform_report') THEN 'platform'
                WHEN contains(n, 'user_daily_export') THEN 'daily'
                WHEN contains(n, 'ltv') THEN 'fpltv'
                WHEN contains(n, 'user_retention_first_login') OR contains(n, '登录留存') THEN 'ret_login'
                WHEN contains(n, 'user_retention_register_user') OR contains(n, '注册留存') THEN 'ret_register'
                WHEN contains(n, 'user_retention_first_pay') OR contains(n, '付费留存') THEN 'ret_fpay'
                WHEN contains(n, 'user_retention_first_play') OR contains(n, '下注留存') THEN 'ret_play'
                WHEN contains(n, '阈值') OR contains(n, 'cost') OR contains(n, 'ads') THEN 'cost'
           END AS by_name,
           CASE WHEN header IS NULL THEN NULL
                WHEN regexp_matches(header, '渠道|总代|代理|agent|channel')
                     AND regexp_matches(header, '注册|register|活跃|active|充值|付费|pay') THEN 'agent'
                WHEN regexp_matches(header, 'FPLTV|首充LTV|首充ltv') THEN 'fpltv'
                WHEN regexp_matches(header, 'ltv_d1|ltv_d3|ltv_d7|LTV\(D') THEN 'platform'
                WHEN regexp_matches(header, '留存|retention|D1|D3|D7|D14|D30') THEN
                     CASE WHEN regexp_matches(header, '下注|投注|play') THEN 'ret_play'
                          WHEN regexp_matches(header, '首充|first_pay') AND regexp_matches(header, '付费|充值') THEN 'ret_fpay'
                          WHEN regexp_matches(header, '首登|登录|login') THEN 'ret_login'
                          ELSE 'ret_register' END
                WHEN regexp_matches(header, '消耗|展示|点击|spend|cost|impression|click') THEN 'cost'
                WHEN regexp_matches(header, '首充人数|首充金额|firstpay') THEN 'daily'
           END AS by_header
    FROM data_files
),
snapshot_lines AS (
    SELECT file_id, date_text FROM retention_rows
    UNION ALL SELECT file_id, date_text FROM fpltv_rows
), profile AS (
    SELECT file_id, max(d) AS last_date, date_diff('day', min(d), max(d)) AS span_days, count(*) AS row_count
    FROM (SELECT file_id, CASE WHEN regexp_full_match(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS d FROM snapshot_lines)
    GROUP BY file_id
), named AS (
    SELECT file_id,
           string_split(regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$', 0), '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM export_files
), snapshots AS (
    SELECT j.file_id, coalesce(j.by_name, j.by_header) AS kind,
           CASE WHEN len(n.p) >= 5 AND NOT regexp_full_match(n.p[3], '\d+') THEN n.p[2] END AS platform,
           pr.span_days, pr.last_date, pr.row_count
    FROM judged j
    JOIN named n USING (file_id)
    LEFT JOIN profile pr USING (file_id)
), ranked AS (
    SELECT kind, platform, file_id,
           row_number() OVER (PARTITION BY kind, platform
                              ORDER BY span_days DESC NULLS LAST, last_date DESC NULLS LAST,
                                       row_count DESC NULLS LAST, file_id) AS r,
           count(*) OVER (PARTITION BY kind, platform) AS candidates
    FROM snapshots
    WHERE kind IN ('fpltv', 'ret_login', 'ret_play', 'ret_fpay', 'ret_register')
)
SELECT kind, platform, file_id, candidates FROM ranked WHERE r = 1
