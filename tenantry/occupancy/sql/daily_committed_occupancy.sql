WITH months AS (
    SELECT location_uuid, region, date_trunc('month', month)::DATE AS first_day,
        coalesce(sum(capacity), 0)::BIGINT AS desk_cap, coalesce(sum(desk_occ), 0)::BIGINT AS opening_desks
    FROM bom_eom_occ_cap JOIN dim_location USING (location_uuid)
    WHERE bom_or_eom = 'bom' AND month IS NOT NULL AND region <> 'India'
    GROUP BY ALL
), days AS (
    SELECT *, first_day + unnest(range(day(last_day(first_day))))::INT AS report_date FROM months
), bookings AS (
    SELECT DISTINCT transaction_id, location_uuid AS booked_at, date_reserved_local::DATE AS booked_on, desks_changed
    FROM desk_transactions
), rolled AS (
    SELECT location_uuid, region, report_date, desk_cap, opening_desks,
        coalesce(sum(desks_changed) FILTER (booked_on = report_date), 0)::BIGINT AS booked_desks,
        opening_desks + coalesce(sum(desks_changed), 0)::BIGINT AS committed_desks
    FROM days LEFT JOIN bookings ON booked_at = location_uuid AND booked_on BETWEEN first_day AND report_date
    WHERE report_date <= DATE '2019-07-01'
    GROUP BY location_uuid, region, report_date, desk_cap, opening_desks
)
SELECT rolled.*, committed_desks / nullif(rolled.desk_cap, 0) AS committed_perc,
    counted.opening_desks - committed_desks AS unexplained_desks
FROM rolled
LEFT JOIN months AS counted ON counted.location_uuid = rolled.location_uuid AND counted.first_day = report_date + 1
