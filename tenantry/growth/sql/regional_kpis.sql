SELECT month AS report_month, series_month, region,
    desk_cap_bom::DOUBLE AS desk_cap_bom, desk_occ_bom::DOUBLE AS desk_occ_bom, desk_occ_perc_bom, res_occ_perc_bom,
    nonhd_cap_bom::DOUBLE AS nonhd_cap_bom, nonhd_occ_bom::DOUBLE AS nonhd_occ_bom, nonhd_desk_occ_perc_bom,
    occ_target, occ_perc_to_target, churn_target, churn_perc_to_target,
    new_sales::DOUBLE AS new_sales, upgrades::DOUBLE AS upgrades, total_desk_sales::DOUBLE AS total_desk_sales,
    sales_goal, total_desk_sales / nullif(sales_goal, 0) AS sales_perc_to_goal,
    accounts_count, orgs_count, desk_churn::DOUBLE AS desk_churn, churn_perc, retention_perc
FROM {{occupancy_vs_target}} AS occupancy
LEFT JOIN {{churn_rate}} AS lost USING (month, region)
LEFT JOIN {{next_month_retention}} AS kept USING (month, region)
LEFT JOIN {{sales_vs_goal_by_region}} AS sold USING (month, region)
