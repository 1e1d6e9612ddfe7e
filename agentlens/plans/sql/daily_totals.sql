-- Daily first-pay totals per day and agent id, with the first non-null raw name in source order.
WITH ops_typed AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（\d+）$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name,
           coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\((\d+)\)$', 1), '') AS BIGINT),
                    TRY_CAST(nullif(regexp_extract(regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（(\d+)）$', 1), '') AS BIGINT)) AS tail_id
    FROM ops_rows
    WHERE channel_name IS NOT NULL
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
), std_daily AS (
    SELECT d.row_id, d.file_id, d.line_no, CASE WHEN regexp_full_match(regexp_replace(translate(d.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(d.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(translate(d.agent_id_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(\d+)(\.0)?$', 1), '') AS BIGINT),
                    CASE WHEN d.channel_name IS NOT NULL THEN m.mapped_id END) AS agent_id,
           d.channel_name AS agent_name,
           CAST(trunc(coalesce(CASE WHEN regexp_full_match(regexp_replace(d.fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(d.fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS BIGINT) AS fp_users, coalesce(CASE WHEN regexp_full_match(regexp_replace(d.fp_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(d.fp_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS fp_amount,
           CAST(trunc(coalesce(CASE WHEN regexp_full_match(regexp_replace(d.active_depositors, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(d.active_depositors, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS BIGINT) AS active_depositors
    FROM daily_user_rows d
    LEFT JOIN name_map m ON d.channel_name IS NOT NULL AND m.clean_name = regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(d.channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（\d+）$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
)
SELECT report_date, agent_id,
       arg_min(agent_name, (file_id, line_no, row_id)) FILTER (WHERE agent_name IS NOT NULL) AS agent_name,
       CAST(sum(fp_users) AS BIGINT) AS fp_users, sum(fp_amount) AS fp_amount,
       CAST(sum(active_depositors) AS BIGINT) AS active_depositors
FROM std_daily
WHERE report_date IS NOT NULL AND agent_id IS NOT NULL
GROUP BY report_date, agent_id
