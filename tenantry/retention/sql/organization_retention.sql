WITH held AS (
    SELECT coalesce('organization ' || organization_uuid, 'account ' || account_uuid) AS member, month,
        sum(desks) AS desks
    FROM {{active_months}} AS active LEFT JOIN {{account_organization_resolved}} AS resolved USING (account_uuid)
    GROUP BY ALL
)
SELECT now.month, count(*) AS organizations, count(*) FILTER (later.desks IS NULL) AS lost_organizations,
    sum(now.desks)::BIGINT AS desks,
    sum(least(coalesce(later.desks, 0), now.desks)) / sum(now.desks) AS gross_retention,
    sum(coalesce(later.desks, 0)) / sum(now.desks) AS net_retention
FROM held AS now
LEFT JOIN held AS later ON later.member = now.member AND later.month = now.month + INTERVAL 1 MONTH
WHERE now.month < (SELECT max(month) FROM held)
GROUP BY now.month
