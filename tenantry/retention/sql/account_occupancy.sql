SELECT month, account_uuid, region, sum(desk_occ)::BIGINT AS desk_occ, sum(non_hotdesk_occ)::BIGINT AS nonhd_desk_occ
FROM bom_eom_occ_cap JOIN dim_location USING (location_uuid)
WHERE bom_or_eom = 'bom' AND region <> 'India'
GROUP BY month, account_uuid, region
