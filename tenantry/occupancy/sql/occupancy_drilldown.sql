WITH fact AS (
    SELECT * FROM {{monthly_openings}} AS openings
    JOIN dim_location USING (location_uuid)
    LEFT JOIN dim_account USING (account_uuid)
    WHERE region IS NOT NULL
), levels AS (
    SELECT 'location' AS level, * FROM fact
    UNION ALL SELECT 'region', * REPLACE ('(All)' AS location_uuid) FROM fact
    UNION ALL SELECT 'all', * REPLACE ('(All)' AS location_uuid, '(All)' AS region) FROM fact
)
SELECT month, level, region, location_uuid,
    coalesce(sum(capacity), 0)::BIGINT AS desk_cap,
    coalesce(sum(desk_occ), 0)::BIGINT AS desk_occ,
    coalesce(sum(desk_occ), 0) / nullif(sum(capacity), 0) AS occ_perc,
    count(DISTINCT account_uuid) AS accounts_count,
    count(DISTINCT organization_uuid) AS orgs_count
FROM levels
GROUP BY month, level, region, location_uuid
