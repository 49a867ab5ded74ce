SELECT month, region, sum(capacity)::BIGINT AS desk_cap_bom, count(DISTINCT reservable_uuid) AS res_cap_bom
FROM snapshot_desks JOIN dim_location USING (location_uuid)
WHERE region <> 'India'
GROUP BY month, region
