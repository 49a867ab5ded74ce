WITH bookings AS (
    SELECT *, loaded_at >= month + INTERVAL 1 MONTH + INTERVAL 2 HOUR AS late
    FROM {{owned_bookings}} WHERE region IS NOT NULL AND month IS NOT NULL
), per_account AS (
    SELECT month, region, count(*) FILTER (late) AS late_rows,
        coalesce(sum(moved_in) FILTER (NOT late), 0) + greatest(sum(if(late, 0, transferred)), 0) AS in_time,
        coalesce(sum(moved_in), 0) + greatest(sum(transferred), 0) AS in_all
    FROM bookings GROUP BY month, region, account_uuid, account_name
)
SELECT month, region, sum(late_rows)::BIGINT AS late_rows, sum(in_time)::BIGINT AS first_reported,
    sum(in_all)::BIGINT AS final_sales, sum(in_all - in_time)::BIGINT AS restated
FROM per_account
GROUP BY ALL
