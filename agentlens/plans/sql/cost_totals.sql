-- Advertising cost per day and clean channel name, and per day and platform.
WITH headers AS (
    SELECT file_id,
           list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS names
    FROM export_files
), std_cost AS (
    SELECT c.row_id, CASE WHEN regexp_full_match(regexp_replace(translate(c.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\d{4}(-\d{2}-\d{2}|/\d{2}/\d{2}|\d{4})([\s\p{Z}]+\d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(regexp_replace(substr(regexp_replace(translate(c.date_text, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10), '[-/]', '', 'g')[1:8], '%Y%m%d') AS DATE)
           END AS report_date,
           CASE WHEN c.channel_name IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(c.channel_name, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '（\d+）$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS clean_name,
           nullif(regexp_replace(c.platform_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS platform,
           CASE WHEN len(list_filter(h.names, lambda n: lower(n) IN ('消耗', 'cost', '花费', 'spent'))) > 0 THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(c.spend, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(c.spend, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS spend,
           CASE WHEN len(list_filter(h.names, lambda n: lower(n) IN ('展示', 'impressions'))) > 0 THEN CAST(trunc(coalesce(CASE WHEN regexp_full_match(regexp_replace(c.impressions, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(c.impressions, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS BIGINT) END AS impressions,
           CASE WHEN len(list_filter(h.names, lambda n: lower(n) IN ('点击', 'clicks'))) > 0 THEN CAST(trunc(coalesce(CASE WHEN regexp_full_match(regexp_replace(c.clicks, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(c.clicks, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS BIGINT) END AS clicks,
           CASE WHEN len(list_filter(h.names, lambda n: lower(n) IN ('提现金额', 'withdrew', 'withdrawal'))) > 0 THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(c.withdrawals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(c.withdrawals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) END AS withdrawals
    FROM ad_cost_rows c
    LEFT JOIN headers h USING (file_id)
)
SELECT 'channel' AS grain, report_date, clean_name AS match_key, sum(spend) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(withdrawals) AS withdrawals
FROM std_cost
WHERE report_date IS NOT NULL AND clean_name IS NOT NULL
GROUP BY report_date, clean_name
UNION ALL
SELECT 'platform' AS grain, report_date, platform AS match_key, sum(spend) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(withdrawals) AS withdrawals
FROM std_cost
WHERE report_date IS NOT NULL AND platform IS NOT NULL
GROUP BY report_date, platform
