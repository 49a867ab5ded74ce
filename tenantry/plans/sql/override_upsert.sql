WITH winners AS (
    SELECT uuid AS company_uuid, company_id AS organization_uuid, parent_domain, decided_by
    FROM override_sheet JOIN {{lookup_answers}} AS answers ON domain = parent_domain
    WHERE is_valid AND uuid IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY uuid)
)
SELECT *, if(company_uuid IN (SELECT company_uuid FROM organization_overrides), 'replaced', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT *, 'kept' FROM organization_overrides ANTI JOIN winners USING (company_uuid)
