-- Rentals in the snapshots with their organization after overrides.
SELECT month, location_uuid, coalesce(real_capacity, 0) AS desks, s.organization_uuid AS recorded_uuid,
    coalesce(
        (SELECT min(o.organization_uuid) FROM organization_overrides AS o WHERE company_uuid = account_uuid),
        s.organization_uuid
    ) AS organization_uuid
FROM snapshot_occupied_desks AS s
WHERE month IS NOT NULL
