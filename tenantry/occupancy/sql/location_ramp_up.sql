WITH located AS (
    SELECT location_uuid, region, month, coalesce(sum(capacity), 0) AS capacity, coalesce(sum(desk_occ), 0) AS desks
    FROM {{monthly_openings}} AS fact JOIN dim_location USING (location_uuid)
    GROUP BY ALL
), open_months AS (
    SELECT *, desks / capacity AS rate, min(month) OVER (PARTITION BY location_uuid) AS opened
    FROM located WHERE capacity > 0
)
SELECT location_uuid, region, opened,
    max(rate) FILTER (month = opened + INTERVAL 3 MONTH) AS rate_3,
    max(rate) FILTER (month = opened + INTERVAL 6 MONTH) AS rate_6,
    max(rate) FILTER (month = opened + INTERVAL 12 MONTH) AS rate_12,
    date_diff('month', opened, min(month) FILTER (rate >= 0.8))::INT AS months_to_80
FROM open_months
WHERE opened > (SELECT min(month) FROM located)
GROUP BY location_uuid, region, opened
