WITH located AS (
    SELECT month, region, location_uuid, coalesce(sum(desk_occ), 0) AS desks
    FROM {{monthly_openings}} AS fact JOIN dim_location USING (location_uuid)
    WHERE region IS NOT NULL
    GROUP BY ALL
), regional AS (
    SELECT month, region, sum(desks) AS desks FROM located GROUP BY ALL
), comparable AS (
    SELECT now.month, now.region, count(*) AS locations, sum(now.desks) / nullif(sum(past.desks), 0) - 1 AS growth
    FROM located AS now
    JOIN located AS past ON past.location_uuid = now.location_uuid AND past.month = now.month - INTERVAL 12 MONTH
    GROUP BY ALL
)
SELECT now.month, now.region, now.desks::BIGINT AS desk_occ,
    now.desks / nullif(m.desks, 0) - 1 AS mom_growth,
    now.desks / nullif(y.desks, 0) - 1 AS yoy_growth,
    coalesce(c.locations, 0) AS same_locations, c.growth AS same_location_growth
FROM regional AS now
LEFT JOIN regional AS m ON m.region = now.region AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN regional AS y ON y.region = now.region AND y.month = now.month - INTERVAL 12 MONTH
LEFT JOIN comparable AS c ON c.region = now.region AND c.month = now.month
