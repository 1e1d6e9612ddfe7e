-- Every distinct clean agent name and the unsigned integer read from the first
-- eight hex digits of its MD5 digest (null for the empty name).
WITH names AS (
    SELECT channel_name AS raw_name FROM agent_report_rows
    UNION SELECT channel_name FROM ops_rows
    UNION SELECT channel_name FROM daily_user_rows
    UNION SELECT agent_name FROM retention_rows
    UNION SELECT agent_name FROM fpltv_rows
), folded AS (
    SELECT regexp_replace(translate(raw_name, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM names
    WHERE raw_name IS NOT NULL
), clean AS (
    SELECT DISTINCT regexp_replace(
               regexp_replace(regexp_replace(regexp_replace(s, '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                              '（\d+）$', ''),
               '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name
    FROM folded
)
SELECT clean_name,
       CASE WHEN clean_name <> '' THEN CAST(CAST('0x' || substr(md5(clean_name), 1, 8) AS UBIGINT) AS BIGINT) END AS hashed_id
FROM clean
