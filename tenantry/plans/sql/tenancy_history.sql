WITH held AS (
    SELECT *,
        month - to_months((dense_rank() OVER (PARTITION BY reservable_uuid, account_uuid ORDER BY month))::INT) AS run
    FROM {{monthly_openings}}
    WHERE desk_occ > 0 AND account_uuid IS NOT NULL AND reservable_uuid IS NOT NULL
)
SELECT reservable_uuid, account_uuid, min(month) AS valid_from,
    (nullif(max(month), (SELECT max(month) FROM held)) + INTERVAL 1 MONTH)::DATE AS valid_to,
    count(DISTINCT month)::INT AS months, max(desk_occ) AS peak_desks
FROM held
GROUP BY reservable_uuid, account_uuid, run
