SELECT month, date_diff('month', month, DATE '2019-07-01')::INT AS series_month, region,
    desk_cap_bom, desk_occ_bom,
    desk_occ_bom / nullif(desk_cap_bom, 0) AS desk_occ_perc_bom,
    res_occ_bom / nullif(res_cap_bom, 0) AS res_occ_perc_bom,
    0::BIGINT AS nonhd_cap_bom, 0::BIGINT AS nonhd_occ_bom, 0::DOUBLE AS nonhd_desk_occ_perc_bom,
    accounts_count, orgs_count
FROM {{capacity_by_region}} AS offered
LEFT JOIN {{occupancy_by_region}} AS rented USING (month, region)
