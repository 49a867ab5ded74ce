SELECT uuid AS company_uuid, company_id AS organization_uuid, parent_domain, decided_by
FROM {{new_rows_with_answers}}
WHERE is_valid
