-- Per file with rows: first and last real date, span in days, all lines and dated lines.
WITH lines AS (
    SELECT file_id, date_text FROM agent_report_rows
    UNION ALL SELECT file_id, date_text FROM ops_rows
    UNION ALL SELECT file_id, date_text FROM daily_user_rows
    UNION ALL SELECT file_id, date_text FROM retention_rows
    UNION ALL SELECT file_id, date_text FROM fpltv_rows
    UNION ALL SELECT file_id, date_text FROM platform_ltv_rows
    UNION ALL SELECT file_id, date_text FROM ad_cost_rows
), dated AS (
    SELECT file_id, CASE WHEN regexp_full_match(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS d
    FROM lines
)
SELECT file_id, min(d) AS first_date, max(d) AS last_date, CAST(date_diff('day', min(d), max(d)) AS INTEGER) AS span_days,
       count(*) AS row_count, count(d) AS dated_rows
FROM dated
GROUP BY file_id
