WITH reservables AS (
    SELECT date_trunc('month', month)::DATE AS month, region, reservable_uuid,
        coalesce(sum(desk_occ) FILTER (bom_or_eom = 'bom'), 0) AS opening,
        coalesce(sum(desk_occ) FILTER (bom_or_eom = 'eom'), 0) AS closing,
        min(bom_or_eom) AS first_side, max(bom_or_eom) AS last_side
    FROM bom_eom_occ_cap JOIN dim_location USING (location_uuid)
    WHERE bom_or_eom IN ('bom', 'eom') AND month IS NOT NULL AND reservable_uuid IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT month, region, sum(opening)::BIGINT AS bom_desks, sum(closing)::BIGINT AS eom_desks,
    sum(greatest(closing - opening, 0))::BIGINT AS taken_desks,
    sum(greatest(opening - closing, 0))::BIGINT AS released_desks,
    taken_desks - released_desks AS net_desks
FROM reservables
GROUP BY month, region
HAVING min(first_side) <> max(last_side)
