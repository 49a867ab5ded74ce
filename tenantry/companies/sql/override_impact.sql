SELECT month, region,
    count(DISTINCT recorded_uuid) AS orgs_recorded, count(DISTINCT organization_uuid) AS orgs_resolved,
    sum(if(organization_uuid IS DISTINCT FROM recorded_uuid, desks, 0))::BIGINT AS reassigned_desks,
    reassigned_desks / nullif(sum(desks), 0) AS reassigned_share
FROM {{overridden_rentals}} AS rentals JOIN dim_location USING (location_uuid)
WHERE region <> 'India'
GROUP BY month, region
