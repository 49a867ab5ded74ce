SELECT report_month, series_month, '(All)' AS region,
    sum(desk_cap_bom) AS desk_cap_bom, sum(desk_occ_bom) AS desk_occ_bom,
    avg(desk_occ_perc_bom) AS desk_occ_perc_bom, avg(res_occ_perc_bom) AS res_occ_perc_bom,
    sum(nonhd_cap_bom) AS nonhd_cap_bom, sum(nonhd_occ_bom) AS nonhd_occ_bom,
    sum(nonhd_desk_occ_perc_bom) AS nonhd_desk_occ_perc_bom,
    sum(occ_target) AS occ_target, avg(occ_perc_to_target) AS occ_perc_to_target,
    sum(churn_target)::BIGINT AS churn_target, avg(churn_perc_to_target) AS churn_perc_to_target,
    any_value(company.new_sales)::DOUBLE AS new_sales, any_value(company.upgrades)::DOUBLE AS upgrades,
    any_value(company.total_desk_sales)::DOUBLE AS total_desk_sales, any_value(company.sales_goal) AS sales_goal,
    any_value(company.total_desk_sales / nullif(company.sales_goal, 0)) AS sales_perc_to_goal,
    sum(accounts_count)::BIGINT AS accounts_count, sum(orgs_count)::BIGINT AS orgs_count,
    sum(desk_churn) AS desk_churn, avg(churn_perc) AS churn_perc, avg(retention_perc) AS retention_perc
FROM {{regional_kpis}} AS regional
LEFT JOIN {{sales_vs_goal_global}} AS company USING (report_month)
GROUP BY report_month, series_month
