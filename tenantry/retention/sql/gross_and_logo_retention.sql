WITH held AS (
    SELECT month, region, account_uuid, greatest(coalesce(sum(desk_occ), 0), 0) AS desks
    FROM {{monthly_openings}} AS fact JOIN dim_location USING (location_uuid)
    WHERE account_uuid IS NOT NULL AND region <> 'India'
    GROUP BY ALL
), base AS (
    SELECT *, unnest([1, 3, 12]) AS horizon FROM held WHERE desks > 0
)
SELECT base.month, base.region, horizon, count(*) AS accounts,
    count(*) FILTER (later.desks > 0) / count(*) AS logo_retention,
    sum(least(coalesce(later.desks, 0), base.desks)) / sum(base.desks) AS gross_retention,
    sum(coalesce(later.desks, 0)) / sum(base.desks) AS net_retention
FROM base
LEFT JOIN held AS later ON later.account_uuid = base.account_uuid AND later.region = base.region
    AND later.month = base.month + to_months(horizon)
WHERE base.month + to_months(horizon) <= (SELECT max(month) FROM held)
GROUP BY ALL
