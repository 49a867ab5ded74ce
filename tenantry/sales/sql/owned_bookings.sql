-- Transactions outside joint ventures, with the desks that count as moved in and as transferred.
SELECT *, date_trunc('month', date_reserved_local)::DATE AS month,
    if(action_type = 'Move In', desks_changed, 0) AS moved_in,
    if(transfer_type IS NULL, 0, coalesce(desks_changed, 0)) AS transferred
FROM desk_transactions JOIN dim_location USING (location_uuid)
WHERE is_joint_venture = false
