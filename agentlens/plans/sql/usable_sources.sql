-- Login, play and pay retention files: usable when the header names a date, platform
-- and agent id column and each of those cells is filled on at least one line.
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
a_h AS (
    SELECT file_id,
           list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS names
    FROM export_files
    WHERE header IS NOT NULL
), a_resolved AS (
    SELECT file_id,
           coalesce(
               list_filter(['日期', '时间', 'date', '统计日期', 'dt'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['日期', '时间', 'date', '统计日期', 'dt'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS date_column,
           coalesce(
               list_filter(['渠道名称', '总代名称', '渠道', 'channel', 'agent_name', '渠道名', 'agent', 'channel_name', '代理名称'],
                           lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['渠道名称', '总代名称', '渠道', 'channel', 'agent_name', '渠道名', 'agent', 'channel_name', '代理名称'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS name_column,
           coalesce(
               list_filter(['代理ID', 'agent_id', 'AgentID', '总代ID'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['代理ID', 'agent_id', 'AgentID', '总代ID'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS id_column,
           coalesce(
               list_filter(['盘口', '平台', 'platform', 'game_platform'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['盘口', '平台', 'platform', 'game_platform'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS platform_column
    FROM a_h
),
filled AS (
    SELECT file_id,
           bool_or(nullif(regexp_replace(date_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') IS NOT NULL) AS has_date,
           bool_or(nullif(regexp_replace(platform_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') IS NOT NULL) AS has_platform,
           bool_or(nullif(regexp_replace(agent_id_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') IS NOT NULL) AS has_id
    FROM retention_rows
    GROUP BY file_id
), files AS (
    SELECT j.file_id, coalesce(j.by_name, j.by_header) AS kind,
           a.date_column IS NOT NULL AND a.platform_column IS NOT NULL AND a.id_column IS NOT NULL AS has_columns,
           coalesce(f.has_date AND f.has_platform AND f.has_id, false) AS has_values
    FROM judged j
    LEFT JOIN a_resolved a USING (file_id)
    LEFT JOIN filled f USING (file_id)
)
SELECT file_id, kind, has_columns AND has_values AS usable,
       CASE WHEN NOT has_columns THEN 'no_columns' WHEN NOT has_values THEN 'no_values' END AS reason
FROM files
WHERE kind IN ('ret_login', 'ret_play', 'ret_fpay')
