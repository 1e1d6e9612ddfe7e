-- For each clean channel name in betting lines with a real date, the tail id it
-- carries most often (ties to the smaller id), its count and the number of ids seen.
WITH t AS (
    SELECT regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
           regexp_replace(translate(channel_name, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM ops_rows
    WHERE channel_name IS NOT NULL
), typed AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(d, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           regexp_replace(
               regexp_replace(regexp_replace(regexp_replace(s, '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                              '（\d+）$', ''),
               '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name,
           coalesce(TRY_CAST(nullif(regexp_extract(s, '\((\d+)\)$', 1), '') AS BIGINT),
                    TRY_CAST(nullif(regexp_extract(s, '（(\d+)）$', 1), '') AS BIGINT)) AS tail_id
    FROM t
), counted AS (
    SELECT clean_name, tail_id, count(*) AS occurrences
    FROM typed
    WHERE report_date IS NOT NULL AND tail_id IS NOT NULL
    GROUP BY clean_name, tail_id
), ranked AS (
    SELECT clean_name, tail_id, occurrences,
           row_number() OVER (PARTITION BY clean_name ORDER BY occurrences DESC, tail_id) AS r,
           count(*) OVER (PARTITION BY clean_name) AS candidates
    FROM counted
)
SELECT clean_name, tail_id AS agent_id, occurrences, candidates FROM ranked WHERE r = 1
