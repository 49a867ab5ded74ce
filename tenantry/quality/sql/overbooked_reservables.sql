WITH rented AS (
    SELECT month, reservable_uuid, coalesce(sum(real_capacity), 0)::BIGINT AS occupied,
        count(DISTINCT account_uuid) AS accounts
    FROM snapshot_occupied_desks
    WHERE month IS NOT NULL AND reservable_uuid IS NOT NULL
    GROUP BY ALL
), offered AS (
    SELECT month, reservable_uuid, max(capacity)::BIGINT AS capacity FROM snapshot_desks GROUP BY ALL
)
SELECT *, CASE WHEN offered.month IS NULL THEN 'not_offered' WHEN accounts > 1 THEN 'several_accounts'
    WHEN occupied > capacity THEN 'over_capacity' END AS issue
FROM rented LEFT JOIN offered USING (month, reservable_uuid)
WHERE issue IS NOT NULL
