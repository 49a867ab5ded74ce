-- Every goal once, floored to six decimals.
SELECT DISTINCT * REPLACE (floor(coalesce(goal, 0) * 1e6) / 1e6 AS goal) FROM desk_sales_goals
