-- The rows of location_occupancy_forecast without their forecasts.
WITH located AS (
    SELECT location_uuid, month, coalesce(sum(desk_occ), 0)::BIGINT AS desks, sum(capacity) AS capacity
    FROM {{monthly_openings}}
    WHERE location_uuid IS NOT NULL
    GROUP BY ALL
), outlooks AS (
    SELECT location_uuid, (month + to_months(unnest([1, 2, 3])))::DATE AS month, desks AS last_desks
    FROM located
    WHERE capacity > 0 AND located.month = (SELECT max(month) FROM located) - INTERVAL 3 MONTH
)
SELECT outlooks.*, coalesce(desks, 0) AS actual_desks
FROM outlooks LEFT JOIN located USING (location_uuid, month)
