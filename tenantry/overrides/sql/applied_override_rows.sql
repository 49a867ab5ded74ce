SELECT DISTINCT row_no, uuid, organization_uuid, s.parent_domain AS sheet_domain, o.parent_domain AS stored_domain,
    s.decided_by AS sheet_decided_by, o.decided_by AS stored_decided_by
FROM override_sheet AS s JOIN organization_overrides AS o ON company_uuid IS NOT DISTINCT FROM uuid
