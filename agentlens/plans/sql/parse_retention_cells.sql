-- Retention cells as percentages: (x%) gives x, a trailing x% gives x, a bare
-- number v gives v*100 when v <= 1 and v otherwise, anything else 0.
WITH t AS (
    SELECT row_id,
           [regexp_replace(ret_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ret_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ret_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ret_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ret_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')] AS s
    FROM retention_rows
), v AS (
    SELECT row_id,
           list_transform(s, lambda x: CASE
               WHEN regexp_matches(x, '\([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%\)')
                   THEN CAST(regexp_extract(x, '\(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%\)', 1) AS DOUBLE)
               WHEN regexp_matches(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?%$')
                   THEN CAST(regexp_extract(x, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)%$', 1) AS DOUBLE)
               WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND CAST(x AS DOUBLE) <= 1
                   THEN CAST(x AS DOUBLE) * 100.0
               WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x AS DOUBLE)
               ELSE 0.0 END) AS n
    FROM t
)
SELECT row_id, coalesce(n[1], 0.0) AS ret_d1, coalesce(n[2], 0.0) AS ret_d3, coalesce(n[3], 0.0) AS ret_d7,
       coalesce(n[4], 0.0) AS ret_d15, coalesce(n[5], 0.0) AS ret_d30
FROM v
