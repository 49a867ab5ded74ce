WITH sales AS {{account_sales_by_region}}, charged AS (
    SELECT sold.region, sold.month, goal
    FROM {{distinct_goals}} AS planned
    LEFT JOIN (SELECT DISTINCT region, month FROM sales) AS sold
        ON select_grouping = 'Region' AND user_selection = sold.region AND planned.month = sold.month
)
SELECT region, month,
    coalesce(sum(new_sales), 0)::BIGINT AS new_sales,
    coalesce(sum(upgrades), 0)::BIGINT AS upgrades,
    (coalesce(sum(new_sales), 0) + coalesce(sum(upgrades), 0))::BIGINT AS total_desk_sales,
    coalesce(sum(goal), 0) AS sales_goal
FROM (FROM sales UNION ALL BY NAME FROM charged)
GROUP BY region, month
