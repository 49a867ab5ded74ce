WITH transfers AS (
    SELECT month, region, transferred,
        unnest(['spelling', 'account', 'organization']) AS netted_by,
        unnest([
            [account_uuid, account_name],
            [account_uuid],
            [coalesce('organization ' || organization_uuid, 'account ' || account_uuid)]
        ]) AS member
    FROM {{owned_bookings}} AS bookings LEFT JOIN {{account_organization_resolved}} AS resolved USING (account_uuid)
    WHERE month IS NOT NULL AND region IS NOT NULL AND transfer_type IS NOT NULL
), nets AS (
    SELECT month, region, netted_by, member, greatest(sum(transferred), 0) AS upgrades FROM transfers GROUP BY ALL
)
SELECT month, region,
    (sum(upgrades) FILTER (netted_by = 'spelling'))::BIGINT AS reported_upgrades,
    (sum(upgrades) FILTER (netted_by = 'account'))::BIGINT AS account_upgrades,
    (sum(upgrades) FILTER (netted_by = 'organization'))::BIGINT AS organization_upgrades
FROM nets
GROUP BY ALL
