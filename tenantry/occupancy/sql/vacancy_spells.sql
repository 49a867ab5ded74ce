WITH listed AS (
    SELECT reservable_uuid, month, coalesce(max(capacity), 0) AS capacity, count(*) FILTER (desk_occ > 0) = 0 AS vacant
    FROM {{monthly_openings}} AS fact
    WHERE reservable_uuid IS NOT NULL
    GROUP BY reservable_uuid, month
), runs AS (
    SELECT *, month - to_months(row_number() OVER (PARTITION BY reservable_uuid ORDER BY month)::INT) AS run
    FROM listed WHERE vacant
), spells AS (
    SELECT reservable_uuid, min(month) AS first_month, max(month) AS last_month,
        count(*)::INT AS months, sum(capacity)::BIGINT AS lost_desk_months
    FROM runs GROUP BY reservable_uuid, run
)
SELECT s.reservable_uuid, first_month, months, lost_desk_months,
    CASE WHEN later.month IS NOT NULL THEN 'let'
        WHEN last_month = (SELECT max(month) FROM listed) THEN 'ongoing' ELSE 'withdrawn' END AS ending
FROM spells AS s
LEFT JOIN listed AS later ON later.reservable_uuid = s.reservable_uuid AND later.month = last_month + INTERVAL 1 MONTH
