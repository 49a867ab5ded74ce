WITH recorded AS (
    SELECT date_trunc('month', month)::DATE AS month, location_uuid, sum(real_capacity) AS lost
    FROM monthly_churn GROUP BY ALL
), booked AS (
    SELECT date_trunc('month', date_reserved_local)::DATE AS month, location_uuid, -sum(desks_changed) AS moved_out
    FROM desk_transactions WHERE action_type = 'Move Out' GROUP BY ALL
), compared AS (
    SELECT month, location_uuid, coalesce(lost, 0)::BIGINT AS churn_desks,
        coalesce(moved_out, 0)::BIGINT AS ledger_desks, churn_desks - ledger_desks AS difference
    FROM recorded FULL JOIN booked USING (month, location_uuid)
    WHERE month IS NOT NULL AND location_uuid IS NOT NULL
)
SELECT *, (sum(difference) OVER (PARTITION BY location_uuid ORDER BY month))::BIGINT AS open_difference
FROM compared
QUALIFY difference <> 0
