WITH offered AS (
    SELECT date_trunc('month', month)::DATE AS month, location_uuid, reservable_uuid,
        coalesce(sum(capacity), 0)::BIGINT AS snapshot_capacity
    FROM snapshot_desks
    WHERE month IS NOT NULL AND location_uuid IS NOT NULL AND reservable_uuid IS NOT NULL
    GROUP BY ALL
), fact AS (
    SELECT month, location_uuid, reservable_uuid, coalesce(sum(capacity), 0)::BIGINT AS fact_capacity
    FROM {{monthly_openings}}
    WHERE location_uuid IS NOT NULL AND reservable_uuid IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN fact_capacity IS NULL THEN 'only_snapshot'
    WHEN snapshot_capacity IS NULL THEN 'only_fact' ELSE 'capacity_differs' END AS issue
FROM offered FULL JOIN fact USING (month, location_uuid, reservable_uuid)
WHERE snapshot_capacity IS DISTINCT FROM fact_capacity
    AND month IN (SELECT month FROM offered INTERSECT SELECT month FROM fact)
