WITH periods AS (
    SELECT *, unnest(['Week', 'Month', 'Quarter']) AS time_grouping
    FROM desk_transactions LEFT JOIN dim_location USING (location_uuid)
    WHERE date_reserved_local IS NOT NULL
), selections AS (
    SELECT *, unnest(['Region', 'Global']) AS select_grouping,
        unnest([coalesce(region, '(Unknown)'), 'Global']) AS user_selection
    FROM periods
), switches AS (
    SELECT *, unnest([true, false]) AS include_jv FROM selections
), per_account AS (
    SELECT time_grouping, select_grouping, include_jv, user_selection,
        date_trunc(lower(time_grouping), date_reserved_local)::DATE AS period_start, account_uuid, account_name,
        coalesce(sum(desks_changed) FILTER (action_type = 'Move In'), 0) AS moved_in,
        coalesce(sum(desks_changed) FILTER (transfer_type IS NOT NULL), 0) AS transferred
    FROM switches
    WHERE include_jv OR is_joint_venture = false
    GROUP BY ALL
)
SELECT time_grouping, select_grouping, include_jv, user_selection, period_start,
    sum(moved_in)::BIGINT AS new_sales, sum(greatest(transferred, 0))::BIGINT AS upgrades,
    sum(moved_in + greatest(transferred, 0))::BIGINT AS total_desk_sales
FROM per_account
GROUP BY ALL
