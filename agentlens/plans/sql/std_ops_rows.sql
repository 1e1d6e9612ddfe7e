-- Betting operation lines with a real date and a channel name: clean name, id
-- from the name tail and the four betting measures as numbers.
WITH t AS (
    SELECT row_id, channel_name,
           regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
           regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s,
           [regexp_replace(bet_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(win_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(bet_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(bettors, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')] AS cells
    FROM ops_rows
    WHERE channel_name IS NOT NULL
), typed AS (
    SELECT row_id, channel_name, s,
           CASE WHEN regexp_full_match(d, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(d, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           regexp_replace(regexp_replace(s, '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS without_ascii,
           list_transform(cells, lambda x: CASE
               WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x AS DOUBLE)
               ELSE 0.0 END) AS n
    FROM t
)
SELECT row_id, report_date, channel_name AS agent_name,
       regexp_replace(regexp_replace(without_ascii, '（\d+）$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name,
       coalesce(TRY_CAST(nullif(regexp_extract(s, '\((\d+)\)$', 1), '') AS BIGINT),
                TRY_CAST(nullif(regexp_extract(s, '（(\d+)）$', 1), '') AS BIGINT)) AS tail_id,
       coalesce(n[1], 0.0) AS bet_amount, coalesce(n[2], 0.0) AS win_amount,
       CAST(trunc(coalesce(n[3], 0.0)) AS BIGINT) AS bet_count, CAST(trunc(coalesce(n[4], 0.0)) AS BIGINT) AS bettors
FROM typed
WHERE report_date IS NOT NULL
