-- The months in which each account occupied desks.
SELECT account_uuid, month, sum(desk_occ)::BIGINT AS desks
FROM {{monthly_openings}} AS fact
WHERE account_uuid IS NOT NULL
GROUP BY account_uuid, month
HAVING desks > 0
