SELECT row_no, uuid, parent_domain, decided_by, company_id, employees,
    if(employees IS NULL, 'unknown_size', 'under_500') AS reason,
    EXISTS (
        FROM organization_overrides AS o
        WHERE o.company_uuid IS NOT DISTINCT FROM s.uuid AND o.parent_domain IS NOT DISTINCT FROM s.parent_domain
    ) AS applied
FROM override_sheet AS s JOIN {{lookup_answers}} AS answers ON domain = parent_domain
WHERE is_valid AND coalesce(employees, 0) < 500
