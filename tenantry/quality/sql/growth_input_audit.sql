WITH facts AS (
    SELECT 'snapshot_desks' AS table_name, month IS NULL AS undated, capacity AS measure, location_uuid,
        to_json(t) AS whole_row
    FROM snapshot_desks AS t
    UNION ALL SELECT 'snapshot_occupied_desks', month IS NULL, real_capacity, location_uuid, to_json(t)
    FROM snapshot_occupied_desks AS t
    UNION ALL SELECT 'bom_eom_occ_cap', month IS NULL, desk_occ, location_uuid, to_json(t)
    FROM bom_eom_occ_cap AS t
    UNION ALL SELECT 'monthly_churn', month IS NULL, real_capacity, location_uuid, to_json(t)
    FROM monthly_churn AS t
    UNION ALL SELECT 'desk_transactions', date_reserved_local IS NULL, desks_changed, location_uuid, to_json(t)
    FROM desk_transactions AS t
), audited AS (
    SELECT unnest([
        'snapshot_desks', 'snapshot_occupied_desks', 'bom_eom_occ_cap', 'monthly_churn', 'desk_transactions'
    ]) AS table_name
)
SELECT table_name,
    unnest(['null_date', 'null_measure', 'unknown_location', 'null_region', 'repeated']) AS check_name,
    unnest([
        count(whole_row) FILTER (undated),
        count(whole_row) FILTER (measure IS NULL),
        count(whole_row) FILTER (l.location_uuid IS NULL),
        count(l.location_uuid) FILTER (region IS NULL),
        count(whole_row) - count(DISTINCT whole_row)
    ]) AS failed_rows,
    count(whole_row) AS total_rows
FROM audited
LEFT JOIN facts USING (table_name)
LEFT JOIN dim_location AS l ON l.location_uuid = facts.location_uuid
GROUP BY table_name
