-- Every distinct raw agent or channel name: the id in its final (123) or （123）
-- tail, and the name with one ASCII tail and then one full-width tail removed.
WITH names AS (
    SELECT channel_name AS raw_name FROM agent_report_rows
    UNION SELECT channel_name FROM ops_rows
    UNION SELECT channel_name FROM daily_user_rows
    UNION SELECT agent_name FROM retention_rows
    UNION SELECT agent_name FROM fpltv_rows
), folded AS (
    SELECT raw_name,
           regexp_replace(translate(raw_name, '０１２３４５６７８９', '0123456789'),
                          '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM names
    WHERE raw_name IS NOT NULL
), ascii_off AS (
    SELECT raw_name, s,
           regexp_replace(regexp_replace(s, '\(\d+\)$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS a
    FROM folded
)
SELECT raw_name,
       coalesce(TRY_CAST(nullif(regexp_extract(s, '\((\d+)\)$', 1), '') AS BIGINT),
                TRY_CAST(nullif(regexp_extract(s, '（(\d+)）$', 1), '') AS BIGINT)) AS tail_id,
       regexp_replace(regexp_replace(a, '（\d+）$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name
FROM ascii_off
