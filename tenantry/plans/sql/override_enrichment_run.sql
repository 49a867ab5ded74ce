SELECT * FROM organization_overrides UNION ALL {{pending_overrides}}
