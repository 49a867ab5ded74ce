-- At 02:00 UTC it is still the day before in New York.
WITH runs AS (
    SELECT run::DATE AS run_date, (date_trunc('month', run - INTERVAL 1 DAY) - INTERVAL 11 MONTH)::DATE AS window_start
    FROM generate_series(DATE '2019-01-01', DATE '2019-07-01', INTERVAL 1 DAY) AS days(run)
), per_account AS (
    SELECT run_date, window_start,
        coalesce(sum(moved_in), 0) AS moved_in, greatest(coalesce(sum(transferred), 0), 0) AS upgraded
    FROM runs
    LEFT JOIN {{owned_bookings}} AS bookings ON loaded_at < run_date + INTERVAL 2 HOUR
        AND month >= window_start AND month < window_start + INTERVAL 12 MONTH
    GROUP BY run_date, window_start, month, account_uuid, account_name
)
SELECT run_date, window_start, sum(moved_in)::BIGINT AS new_sales, sum(upgraded)::BIGINT AS upgrades,
    sum(moved_in + upgraded)::BIGINT AS total_desk_sales
FROM per_account
GROUP BY ALL
