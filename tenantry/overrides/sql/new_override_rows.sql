SELECT * FROM override_sheet
WHERE NOT EXISTS (FROM organization_overrides WHERE company_uuid IS NOT DISTINCT FROM uuid)
