SELECT organization_uuid AS company_id, count(*) AS history_rows, count(*) AS overrides_added,
    TIMESTAMP '2019-07-01 07:00:00' AS last_run_at
FROM {{pending_overrides}}
GROUP BY organization_uuid
