WITH bookings AS (
    SELECT account_uuid, location_uuid, region, date_trunc('month', date_reserved_local)::DATE AS month,
        sum(desks_changed) AS desks
    FROM desk_transactions JOIN dim_location USING (location_uuid)
    WHERE action_type = 'Move In' AND account_uuid IS NOT NULL AND date_reserved_local IS NOT NULL
        AND region IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, (
        SELECT min(date_diff('month', b.month, fact.month)) FROM {{monthly_openings}} AS fact
        WHERE fact.account_uuid = b.account_uuid AND fact.location_uuid = b.location_uuid AND desk_occ > 0
            AND date_diff('month', b.month, fact.month) BETWEEN 1 AND 3
    ) AS delay
    FROM bookings AS b WHERE desks > 0
)
SELECT month, region, count(*) AS bookings, count(delay) AS converted, sum(desks)::BIGINT AS booked_desks,
    coalesce(sum(desks) FILTER (delay IS NULL), 0)::BIGINT AS unconverted_desks, avg(delay) AS mean_lag
FROM followed
GROUP BY ALL
