-- Mean platform LTV per day and trimmed platform over all lines with a real date.
WITH t AS (
    SELECT regexp_replace(translate(date_text, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
           nullif(regexp_replace(platform_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS platform,
           [regexp_replace(ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')] AS cells
    FROM platform_ltv_rows
), typed AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(d, 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           platform,
           list_transform(cells, lambda x: CASE
               WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x AS DOUBLE)
               ELSE 0.0 END) AS n
    FROM t
)
SELECT report_date, platform,
       avg(coalesce(n[1], 0.0)) AS ltv_d1, avg(coalesce(n[2], 0.0)) AS ltv_d3, avg(coalesce(n[3], 0.0)) AS ltv_d7,
       avg(coalesce(n[4], 0.0)) AS ltv_d14, avg(coalesce(n[5], 0.0)) AS ltv_d30, count(*) AS lines
FROM typed
WHERE report_date IS NOT NULL AND platform IS NOT NULL
GROUP BY report_date, platform
