-- Agent measures summed per day, platform and agent id, with the first non-null
-- name and department in source order and the line count.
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
)
SELECT report_date, platform, agent_id,
       arg_min(agent_name, (file_id, line_no, row_id)) FILTER (WHERE agent_name IS NOT NULL) AS agent_name,
       arg_min(department, (file_id, line_no, row_id)) FILTER (WHERE department IS NOT NULL) AS department,
       CAST(sum(registrations) AS BIGINT) AS registrations, CAST(sum(active_users) AS BIGINT) AS active_users, CAST(sum(depositors) AS BIGINT) AS depositors,
       CAST(sum(fp_users) AS BIGINT) AS fp_users, sum(deposits) AS deposits, sum(fp_amount) AS fp_amount,
       sum(withdrawals) AS withdrawals, sum(net_deposit) AS net_deposit, count(*) AS lines
FROM std_agent
GROUP BY report_date, platform, agent_id
