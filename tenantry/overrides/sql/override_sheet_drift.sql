SELECT *, CASE
        WHEN sheet_domain IS DISTINCT FROM stored_domain AND sheet_decided_by IS DISTINCT FROM stored_decided_by
            THEN 'both'
        WHEN sheet_domain IS DISTINCT FROM stored_domain THEN 'domain'
        WHEN sheet_decided_by IS DISTINCT FROM stored_decided_by THEN 'decided_by'
    END AS changed
FROM {{applied_override_rows}}
WHERE uuid IS NOT NULL AND changed IS NOT NULL
