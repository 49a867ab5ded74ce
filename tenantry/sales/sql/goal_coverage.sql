WITH booked AS (
    SELECT region, month, count(*) AS bookings FROM {{owned_bookings}}
    WHERE region IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT region, month, coalesce(bookings, 0) AS transactions, coalesce(goals, 0) AS goals,
    coalesce(goal, 0) AS sales_goal,
    CASE WHEN goal IS NULL THEN 'no_goal' WHEN bookings IS NULL THEN 'no_sales' ELSE 'matched' END AS status
FROM booked FULL JOIN {{regional_goals}} AS planned USING (region, month)
