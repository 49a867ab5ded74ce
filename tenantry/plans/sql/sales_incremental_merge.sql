SELECT month, region, new_sales, upgrades, total_desk_sales, last_loaded_at
FROM {{sales_vs_goal_by_region}} AS sales
JOIN (
    SELECT month, region, max(loaded_at) AS last_loaded_at FROM {{owned_bookings}} GROUP BY ALL
) AS arrivals USING (month, region)
