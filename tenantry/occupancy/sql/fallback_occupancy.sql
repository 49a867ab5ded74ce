WITH totals AS (
    SELECT month, region,
        sum(capacity)::BIGINT AS desks, sum(desk_occ)::BIGINT AS taken,
        sum(non_hotdesk_capacity)::BIGINT AS office_desks, sum(non_hotdesk_occ)::BIGINT AS office_taken,
        count(DISTINCT reservable_uuid) AS reservables,
        count(DISTINCT reservable_uuid) FILTER (desk_occ > 0) AS in_use,
        count(DISTINCT account_uuid) AS accounts_count,
        count(DISTINCT organization_uuid) AS orgs_count
    FROM {{monthly_openings}} AS fact
    JOIN dim_location USING (location_uuid)
    LEFT JOIN dim_account USING (account_uuid)
    WHERE region <> 'India'
    GROUP BY month, region
)
SELECT month, date_diff('month', month, DATE '2019-07-01')::INT AS series_month, region,
    desks AS desk_cap_bom, taken AS desk_occ_bom,
    taken / nullif(desks, 0) AS desk_occ_perc_bom,
    in_use / nullif(reservables, 0) AS res_occ_perc_bom,
    office_desks AS nonhd_cap_bom, office_taken AS nonhd_occ_bom,
    office_taken / nullif(office_desks, 0) AS nonhd_desk_occ_perc_bom,
    accounts_count, orgs_count
FROM totals
WHERE NOT EXISTS (FROM snapshot_desks AS s WHERE s.month = totals.month OR s.month IS NULL)
