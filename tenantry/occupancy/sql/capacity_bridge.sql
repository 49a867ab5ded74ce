WITH sizes AS (
    SELECT region, month, reservable_uuid, coalesce(max(capacity), 0)::BIGINT AS desks
    FROM snapshot_desks JOIN dim_location USING (location_uuid)
    WHERE month IS NOT NULL AND reservable_uuid IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT region, month, lag(month) OVER (PARTITION BY region ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT region, month FROM sizes)
    QUALIFY previous_month IS NOT NULL
), closing AS (
    SELECT steps.*, reservable_uuid, desks AS new_size FROM steps JOIN sizes USING (region, month)
), opening AS (
    SELECT steps.*, reservable_uuid, desks AS old_size
    FROM steps JOIN sizes ON sizes.region = steps.region AND sizes.month = previous_month
)
SELECT region, month, previous_month,
    sum(old_size)::BIGINT AS opening_desks,
    coalesce(sum(new_size) FILTER (old_size IS NULL), 0)::BIGINT AS added_desks,
    coalesce(sum(old_size) FILTER (new_size IS NULL), 0)::BIGINT AS removed_desks,
    coalesce(sum(new_size - old_size), 0)::BIGINT AS resized_desks,
    sum(new_size)::BIGINT AS closing_desks
FROM opening FULL JOIN closing USING (region, month, previous_month, reservable_uuid)
GROUP BY ALL
