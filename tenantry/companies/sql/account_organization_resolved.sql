WITH choices AS (
    SELECT company_uuid AS account_uuid, min(organization_uuid) AS chosen, count(DISTINCT organization_uuid) AS n
    FROM organization_overrides WHERE company_uuid IS NOT NULL GROUP BY ALL
)
SELECT account_uuid, coalesce(chosen, a.organization_uuid) AS organization_uuid,
    a.organization_uuid AS previous_organization_uuid,
    CASE WHEN n > 0 THEN 'override' WHEN a.organization_uuid IS NOT NULL THEN 'dimension' ELSE 'none' END AS source,
    coalesce(n, 0) AS override_choices
FROM dim_account AS a FULL JOIN choices USING (account_uuid)
