SELECT history.* EXCLUDE (accounts_count, orgs_count),
    members_target_amt AS occ_target,
    desk_occ_bom / nullif(members_target_amt, 0) AS occ_perc_to_target,
    accounts_count, orgs_count
FROM ({{snapshot_occupancy}} UNION {{fallback_occupancy}}) AS history
LEFT JOIN occupancy_targets ON month = month_start_date AND region = region_name
