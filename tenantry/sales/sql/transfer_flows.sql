WITH nets AS (
    SELECT month, account_uuid, region, sum(transferred) AS net
    FROM {{owned_bookings}}
    WHERE region IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT month, account_uuid, greatest(sum(net) FILTER (net > 0), sum(-net) FILTER (net < 0)) AS larger
    FROM nets GROUP BY ALL
)
SELECT month, losing.region AS from_region, gaining.region AS to_region,
    sum(-losing.net * gaining.net / larger) AS desks, count(*) AS accounts
FROM nets AS losing
JOIN nets AS gaining USING (month, account_uuid)
JOIN totals USING (month, account_uuid)
WHERE losing.net < 0 AND gaining.net > 0
GROUP BY ALL
