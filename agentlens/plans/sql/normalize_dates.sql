-- Every distinct raw date cell of the seven row tables and the calendar day it means.
WITH cells AS (
    SELECT date_text FROM agent_report_rows
    UNION SELECT date_text FROM ops_rows
    UNION SELECT date_text FROM daily_user_rows
    UNION SELECT date_text FROM retention_rows
    UNION SELECT date_text FROM fpltv_rows
    UNION SELECT date_text FROM platform_ltv_rows
    UNION SELECT date_text FROM ad_cost_rows
), folded AS (
    SELECT date_text,
           regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM cells
    WHERE date_text IS NOT NULL
)
SELECT date_text,
       CASE WHEN regexp_full_match(s, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
            THEN CAST(try_strptime(regexp_replace(substr(s, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
       END AS report_date
FROM folded
