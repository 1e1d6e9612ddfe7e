-- First-pay LTV cells as numbers: the number right before an opening bracket,
-- else a cell that is wholly a number, else 0.
WITH t AS (
    SELECT row_id,
           [regexp_replace(ltv_d1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d3, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d7, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d14, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d15, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            regexp_replace(ltv_d30, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')] AS s
    FROM fpltv_rows
), v AS (
    SELECT row_id,
           list_transform(s, lambda x: CASE
               WHEN regexp_matches(x, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\(')
                   THEN CAST(regexp_extract(x, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\(', 1) AS DOUBLE)
               WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x AS DOUBLE)
               ELSE 0.0 END) AS n
    FROM t
)
SELECT row_id, coalesce(n[1], 0.0) AS ltv_d1, coalesce(n[2], 0.0) AS ltv_d2, coalesce(n[3], 0.0) AS ltv_d3,
       coalesce(n[4], 0.0) AS ltv_d7, coalesce(n[5], 0.0) AS ltv_d14, coalesce(n[6], 0.0) AS ltv_d15,
       coalesce(n[7], 0.0) AS ltv_d30
FROM v
