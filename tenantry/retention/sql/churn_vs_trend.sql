WITH opening AS (
    SELECT month, region, coalesce(sum(desk_occ), 0)::BIGINT AS opening_desks
    FROM {{monthly_openings}} AS fact JOIN dim_location USING (location_uuid)
    WHERE region <> 'India'
    GROUP BY ALL
), losses AS (
    SELECT opening.*, coalesce(desk_churn, 0) AS desk_churn
    FROM opening LEFT JOIN {{churn_rate}} AS lost USING (month, region)
), compared AS (
    SELECT *, opening_desks * (
        SELECT sum(past.desk_churn) / nullif(sum(past.opening_desks), 0) FROM losses AS past
        WHERE past.region = now.region AND date_diff('month', past.month, now.month) BETWEEN 1 AND 12
    ) AS expected_churn
    FROM losses AS now
)
SELECT *, desk_churn / nullif(expected_churn, 0) AS churn_to_expected FROM compared
