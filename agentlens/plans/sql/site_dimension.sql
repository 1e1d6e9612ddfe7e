-- All sites (no allow or deny list, no cut), text trimmed and null as ''.
SELECT site_id,
       coalesce(regexp_replace(product, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS product,
       coalesce(regexp_replace(platform, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS platform,
       coalesce(regexp_replace(system, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS system,
       coalesce(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS region,
       coalesce(regexp_replace(department, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS department
FROM site_list
