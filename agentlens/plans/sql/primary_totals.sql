-- Primary first-pay users summed per day, platform and agent id.
WITH catalog AS (
    SELECT file_id, path, header, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), data_files AS (
    SELECT file_id, header, file_name, lower(file_name) AS n FROM catalog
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
           END AS by_header,
           file_name
    FROM data_files
), file_kind AS (
    SELECT file_id, coalesce(by_name, by_header) AS kind,
           string_split(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM judged
), file_info AS (
    SELECT k.file_id, k.kind,
           CASE WHEN len(k.p) >= 5 AND NOT regexp_full_match(k.p[3], '\d+') THEN k.p[2] END AS file_platform,
           list_contains(list_transform(string_split(coalesce(e.header, ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '裂变类型')
               AS has_referral
    FROM file_kind k JOIN export_files e USING (file_id)
), typed AS (
    SELECT r.row_id, r.file_id, f.kind, f.has_referral,
           CASE WHEN regexp_full_match(regexp_replace(translate(r.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(r.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS cohort_date,
           coalesce(f.file_platform, nullif(regexp_replace(r.platform_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS platform,
           coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(translate(r.agent_id_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(\d+)(\.0)?$', 1), '') AS BIGINT), coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(translate(r.agent_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\((\d+)\)$', 1), '') AS BIGINT),
                    TRY_CAST(nullif(regexp_extract(regexp_replace(translate(r.agent_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（(\d+)）$', 1), '') AS BIGINT))) AS agent_id,
           coalesce(regexp_replace(r.referral_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS referral,
           CAST(trunc(coalesce(CASE WHEN regexp_full_match(regexp_replace(r.fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS BIGINT) AS fp_users,
           CASE WHEN regexp_matches(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
                WHEN regexp_matches(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
                WHEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END <= 1 THEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END * 100.0
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ret_d1,
           CASE WHEN regexp_matches(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
                WHEN regexp_matches(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
                WHEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END <= 1 THEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END * 100.0
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ret_d3,
           CASE WHEN regexp_matches(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
                WHEN regexp_matches(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
                WHEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END <= 1 THEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END * 100.0
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ret_d7,
           CASE WHEN regexp_matches(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
                WHEN regexp_matches(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
                WHEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END <= 1 THEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END * 100.0
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ret_d15,
           CASE WHEN regexp_matches(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
                WHEN regexp_matches(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                    THEN CAST(regexp_extract(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
                WHEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END <= 1 THEN CASE WHEN regexp_full_match(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END * 100.0
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(r.ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS ret_d30
    FROM retention_rows r
    JOIN file_info f USING (file_id)
), std_primary AS (
    SELECT row_id, cohort_date AS report_date, platform, agent_id, fp_users AS primary_fp_users FROM typed
    WHERE kind = 'ret_login' AND referral = '全部' AND cohort_date IS NOT NULL AND agent_id IS NOT NULL
)
SELECT report_date, platform, agent_id, CAST(sum(primary_fp_users) AS BIGINT) AS primary_fp_users
FROM std_primary
GROUP BY report_date, platform, agent_id
