WITH sizes AS (
    SELECT month, region, organization_uuid, sum(desks)::BIGINT AS desks,
        nullif(sum(sum(desks)) OVER (PARTITION BY month, region), 0) AS all_desks
    FROM {{overridden_rentals}} AS rentals JOIN dim_location USING (location_uuid)
    WHERE region IS NOT NULL
    GROUP BY month, region, organization_uuid
)
SELECT month, region, (row_number() OVER ranking)::INT AS position, organization_uuid, desks,
    desks / all_desks AS share, sum(desks) OVER ranking / all_desks AS cumulative_share
FROM sizes
WHERE organization_uuid IS NOT NULL
WINDOW ranking AS (PARTITION BY month, region ORDER BY desks DESC, organization_uuid)
QUALIFY position <= 10
