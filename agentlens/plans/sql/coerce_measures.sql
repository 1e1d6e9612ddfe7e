-- Agent report measures as numbers: a trimmed plain decimal cell gives its value,
-- anything else 0; counts are truncated to whole numbers.
WITH t AS (
    SELECT row_id,
           regexp_replace(registrations, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS registrations,
           regexp_replace(active_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS active_users,
           regexp_replace(depositors, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS depositors,
           regexp_replace(fp_users, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fp_users,
           regexp_replace(deposits, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS deposits,
           regexp_replace(fp_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fp_amount,
           regexp_replace(withdrawals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS withdrawals,
           regexp_replace(net_deposit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS net_deposit
    FROM agent_report_rows
), n AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(registrations, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(registrations AS DOUBLE) END AS registrations,
           CASE WHEN regexp_full_match(active_users, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(active_users AS DOUBLE) END AS active_users,
           CASE WHEN regexp_full_match(depositors, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(depositors AS DOUBLE) END AS depositors,
           CASE WHEN regexp_full_match(fp_users, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(fp_users AS DOUBLE) END AS fp_users,
           CASE WHEN regexp_full_match(deposits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(deposits AS DOUBLE) END AS deposits,
           CASE WHEN regexp_full_match(fp_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(fp_amount AS DOUBLE) END AS fp_amount,
           CASE WHEN regexp_full_match(withdrawals, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(withdrawals AS DOUBLE) END AS withdrawals,
           CASE WHEN regexp_full_match(net_deposit, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(net_deposit AS DOUBLE) END AS net_deposit
    FROM t
)
SELECT row_id,
       CAST(coalesce(trunc(registrations), 0) AS BIGINT) AS registrations,
       CAST(coalesce(trunc(active_users), 0) AS BIGINT) AS active_users,
       CAST(coalesce(trunc(depositors), 0) AS BIGINT) AS depositors,
       CAST(coalesce(trunc(fp_users), 0) AS BIGINT) AS fp_users,
       coalesce(deposits, 0.0) AS deposits,
       coalesce(fp_amount, 0.0) AS fp_amount,
       coalesce(withdrawals, 0.0) AS withdrawals,
       coalesce(net_deposit, 0.0) AS net_deposit
FROM n
