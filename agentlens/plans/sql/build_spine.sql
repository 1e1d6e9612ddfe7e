-- The report keys of every day: agent keys, plus cohort keys (login, play or pay
-- retention, or first-pay LTV) that no agent line has, with names filled in.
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
), file_meta AS (
    SELECT file_id,
           CASE WHEN len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+') THEN p[2] END AS file_platform,
           CASE WHEN len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+') THEN p[3] END AS region
    FROM parts
), file_rate AS (
    SELECT file_id, file_platform,
           coalesce((SELECT r.rate FROM fx_rates r WHERE contains(m.region, r.region) ORDER BY r.priority LIMIT 1), 6.0)
               AS fx_rate
    FROM file_meta m
), ops_named AS (
    SELECT regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
           regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM ops_rows
    WHERE channel_name IS NOT NULL
), ops_typed AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(d, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           regexp_replace(
               regexp_replace(regexp_replace(regexp_replace(s, '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（\d+）$', ''),
               '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name,
           coalesce(TRY_CAST(nullif(regexp_extract(s, '\((\d+)\)$', 1), '') AS BIGINT),
                    TRY_CAST(nullif(regexp_extract(s, '（(\d+)）$', 1), '') AS BIGINT)) AS tail_id
    FROM ops_named
), name_map AS (
    SELECT clean_name, tail_id AS mapped_id
    FROM (
        SELECT clean_name, tail_id,
               row_number() OVER (PARTITION BY clean_name ORDER BY count(*) DESC, tail_id) AS r
        FROM ops_typed
        WHERE report_date IS NOT NULL AND tail_id IS NOT NULL
        GROUP BY clean_name, tail_id
    )
    WHERE r = 1
), agent_cells AS (
    SELECT a.row_id, a.file_id, a.line_no, a.channel_name,
           regexp_replace(translate(a.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
           regexp_replace(translate(a.agent_id_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS id_text,
           CASE WHEN a.channel_name IS NOT NULL THEN
               regexp_replace(
                   regexp_replace(
                       regexp_replace(
                           regexp_replace(regexp_replace(translate(a.channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                          '\(\d+\)$', ''),
                           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                       '（\d+）$', ''),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
           END AS clean_name,
           [regexp_replace(a.registrations, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), regexp_replace(a.active_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(a.depositors, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), regexp_replace(a.fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(a.deposits, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), regexp_replace(a.fp_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(a.withdrawals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), regexp_replace(a.net_deposit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')] AS measure_cells,
           f.file_platform, f.fx_rate
    FROM agent_report_rows a
    LEFT JOIN file_rate f USING (file_id)
), agent_typed AS (
    SELECT c.*,
           CASE WHEN regexp_full_match(d, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(d, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           coalesce(
               TRY_CAST(nullif(regexp_extract(id_text, '^(\d+)(\.0)?$', 1), '') AS BIGINT),
               m.mapped_id,
               CASE WHEN c.clean_name <> '' THEN CAST(CAST('0x' || substr(md5(c.clean_name), 1, 8) AS UBIGINT) AS BIGINT) END
           ) AS agent_id,
           coalesce(c.file_platform,
                    CASE WHEN c.clean_name IS NOT NULL THEN
                        coalesce(string_split(
                            regexp_replace(
                                regexp_replace(regexp_replace(c.clean_name, '[-\s\p{Z}]+', '_', 'g'), '_+', '_', 'g'),
                                '^_|_$', '', 'g'),
                            '_')[1], '')
                    END) AS platform,
           list_transform(measure_cells, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x AS DOUBLE) END) AS n
    FROM agent_cells c
    LEFT JOIN name_map m ON m.clean_name = c.clean_name
), std_agent AS (
    SELECT t.row_id, t.file_id, t.line_no, t.report_date, t.platform, t.agent_id, t.channel_name AS agent_name, t.clean_name,
           coalesce(dl.department, t.platform) AS department,
           CAST(trunc(coalesce(n[1], 0.0)) AS BIGINT) AS registrations,
           CAST(trunc(coalesce(n[2], 0.0)) AS BIGINT) AS active_users,
           CAST(trunc(coalesce(n[3], 0.0)) AS BIGINT) AS depositors,
           CAST(trunc(coalesce(n[4], 0.0)) AS BIGINT) AS fp_users,
           coalesce(n[5], 0.0) / coalesce(t.fx_rate, 6.0) AS deposits,
           coalesce(n[6], 0.0) / coalesce(t.fx_rate, 6.0) AS fp_amount,
           coalesce(n[7], 0.0) / coalesce(t.fx_rate, 6.0) AS withdrawals,
           coalesce(n[8], 0.0) / coalesce(t.fx_rate, 6.0) AS net_deposit
    FROM agent_typed t
    LEFT JOIN dept_lookup dl ON dl.platform_key = t.platform
    WHERE t.report_date IS NOT NULL AND t.agent_id IS NOT NULL
),
r_catalog AS (
    SELECT file_id, path, header, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), r_data_files AS (
    SELECT file_id, header, file_name, lower(file_name) AS n FROM r_catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), r_judged AS (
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
    FROM r_data_files
), r_file_kind AS (
    SELECT file_id, coalesce(by_name, by_header) AS kind,
           string_split(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM r_judged
), r_file_info AS (
    SELECT k.file_id, k.kind,
           CASE WHEN len(k.p) >= 5 AND NOT regexp_full_match(k.p[3], '\d+') THEN k.p[2] END AS file_platform,
           list_contains(list_transform(string_split(coalesce(e.header, ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '裂变类型')
               AS has_referral
    FROM r_file_kind k JOIN export_files e USING (file_id)
), r_typed AS (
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
    JOIN r_file_info f USING (file_id)
), r_std_retention AS (
    SELECT * FROM r_typed
    WHERE kind IN ('ret_login', 'ret_play', 'ret_fpay', 'ret_register') AND cohort_date IS NOT NULL
      AND (NOT has_referral OR referral = '全部')
),
l_catalog AS (
    SELECT file_id, path, header, regexp_extract(path, '[^/]*$', 0) AS file_name, string_split(path, '/') AS segments
    FROM export_files
), l_data_files AS (
    SELECT file_id, file_name FROM l_catalog
    WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
      AND NOT starts_with(file_name, '~$')
      AND NOT starts_with(file_name, '.')
      AND NOT list_has_any(
            segments[1:len(segments) - 1],
            ['chrome_user_data', 'cookies', '__pycache__', '.git', 'node_modules', '.venv', 'venv', '.cursor'])
      AND NOT (contains(file_name, 'sites.csv') OR contains(file_name, '阈值营收表') OR contains(file_name, '每日总代数据'))
      AND (contains(path, 'downloads') OR starts_with(file_name, 'TT-'))
), l_parts AS (
    SELECT file_id,
           string_split(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), ' \(\d+\)$', ''), '-') AS p
    FROM l_data_files
), l_file_meta AS (
    SELECT file_id, CASE WHEN len(p) >= 5 AND NOT regexp_full_match(p[3], '\d+') THEN p[2] END AS file_platform
    FROM l_parts
), l_std_fpltv AS (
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
    LEFT JOIN l_file_meta f USING (file_id)
),
agent_daily AS (
    SELECT report_date, platform, agent_id,
           arg_min(agent_name, (file_id, line_no, row_id)) FILTER (WHERE agent_name IS NOT NULL) AS agent_name,
           arg_min(department, (file_id, line_no, row_id)) FILTER (WHERE department IS NOT NULL) AS department
    FROM std_agent
    GROUP BY report_date, platform, agent_id
), cohort_dedup AS (
    SELECT cohort_date, platform, agent_id, avg(ltv_d1) AS ltv_d1, avg(ltv_d2) AS ltv_d2, avg(ltv_d3) AS ltv_d3, avg(ltv_d7) AS ltv_d7, avg(ltv_d14) AS ltv_d14, avg(ltv_d15) AS ltv_d15, avg(ltv_d30) AS ltv_d30
    FROM l_std_fpltv
    WHERE cohort_date IS NOT NULL
    GROUP BY cohort_date, platform, agent_id
), cohort_keys AS (
    (SELECT cohort_date AS report_date, platform, agent_id FROM r_std_retention
     WHERE kind IN ('ret_login', 'ret_play', 'ret_fpay') AND platform IS NOT NULL AND agent_id IS NOT NULL
     UNION
     SELECT cohort_date, platform, agent_id FROM cohort_dedup WHERE platform IS NOT NULL AND agent_id IS NOT NULL)
    EXCEPT
    SELECT report_date, platform, agent_id FROM agent_daily
), first_platform AS (
    SELECT report_date, agent_id, agent_name, department FROM (
        SELECT report_date, agent_id, agent_name, department,
               row_number() OVER (PARTITION BY report_date, agent_id ORDER BY platform NULLS LAST) AS r
        FROM agent_daily)
    WHERE r = 1
), spine AS (
    SELECT report_date, platform, agent_id, agent_name, department, 'agent' AS source FROM agent_daily
    UNION ALL
    SELECT k.report_date, k.platform, k.agent_id, f.agent_name, f.department, 'cohort' AS source
    FROM cohort_keys k
    LEFT JOIN first_platform f ON f.report_date = k.report_date AND f.agent_id = k.agent_id
)
SELECT report_date, platform, agent_id, agent_name, department, source FROM spine
