SELECT month, region,
    sum(real_capacity)::BIGINT AS desk_occ_bom,
    count(DISTINCT reservable_uuid) AS res_occ_bom,
    count(DISTINCT account_uuid) AS accounts_count,
    count(DISTINCT organization_uuid) AS orgs_count
FROM snapshot_occupied_desks JOIN dim_location USING (location_uuid)
WHERE region <> 'India'
GROUP BY month, region
