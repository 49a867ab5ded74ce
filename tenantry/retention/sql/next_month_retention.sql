WITH held AS {{account_occupancy}}, followed AS (
    SELECT *, (
        SELECT later.desk_occ FROM held AS later
        WHERE later.account_uuid = now.account_uuid AND later.region = now.region
            AND later.month = now.month + INTERVAL 1 MONTH
    ) AS next_desks
    FROM held AS now
)
SELECT month, region, sum(next_desks) / nullif(sum(desk_occ), 0) AS retention_perc
FROM followed
GROUP BY month, region
