WITH covered AS (
    FROM dim_location WHERE region <> 'India'
), lost AS (
    SELECT date_trunc('month', month)::DATE AS month, region, sum(real_capacity)::BIGINT AS desk_churn
    FROM monthly_churn JOIN covered USING (location_uuid)
    GROUP BY ALL
), opening AS (
    SELECT month, region, sum(desk_occ) AS desks
    FROM {{monthly_openings}} AS fact JOIN covered USING (location_uuid)
    GROUP BY ALL
)
SELECT month, region, desk_churn, desk_churn / nullif(desks, 0) AS churn_perc,
    1000::BIGINT AS churn_target, 0::DOUBLE AS churn_perc_to_target
FROM lost JOIN opening USING (month, region)
