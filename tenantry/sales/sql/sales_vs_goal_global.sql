WITH sales AS (
    SELECT month, coalesce(sum(new_sales), 0)::BIGINT AS new_sales, sum(upgrades)::BIGINT AS upgrades
    FROM {{account_sales_across_regions}}
    WHERE month BETWEEN DATE '2018-07-01' AND DATE '2019-06-01'
    GROUP BY month
), planned AS (
    SELECT month, sum(goal) AS goal FROM {{distinct_goals}}
    WHERE select_grouping = 'Global' AND user_selection = 'Global'
    GROUP BY month
)
SELECT '(All)' AS region, month AS report_month, new_sales, upgrades,
    new_sales + upgrades AS total_desk_sales, coalesce(goal, 0) AS sales_goal
FROM sales LEFT JOIN planned USING (month)
