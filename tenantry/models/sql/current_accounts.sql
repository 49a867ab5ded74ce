-- The rows of account_segments without their segments.
WITH current AS (
    SELECT *, count(*) OVER (PARTITION BY account_uuid) AS active_months
    FROM {{active_months}}
    QUALIFY month = max(month) OVER ()
)
SELECT account_uuid, desks, count(DISTINCT location_uuid) AS locations, active_months
FROM current JOIN {{monthly_openings}} AS fact USING (account_uuid, month)
GROUP BY ALL
