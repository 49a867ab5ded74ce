WITH bookings AS (
    FROM {{owned_bookings}} WHERE region IS NOT NULL AND month IS NOT NULL
), calendar AS (
    SELECT region, month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT region, month FROM bookings)
), per_account AS (
    SELECT c.region, c.month, report_date,
        coalesce(sum(moved_in), 0) + greatest(coalesce(sum(transferred), 0), 0) AS sold
    FROM calendar AS c
    LEFT JOIN bookings AS b ON b.region = c.region AND b.month = c.month AND date_reserved_local::DATE <= report_date
    GROUP BY c.region, c.month, report_date, account_uuid, account_name
)
SELECT region, report_date, sum(sold)::BIGINT AS sales_to_date, coalesce(goal, 0) AS sales_goal,
    sales_to_date / (nullif(goal, 0) * day(report_date) / day(last_day(report_date))) AS pace
FROM per_account LEFT JOIN {{regional_goals}} AS planned USING (region, month)
GROUP BY region, report_date, goal
