WITH first_run AS (
    SELECT TIMESTAMP '2019-07-01 07:00' AS run_at, uuid, parent_domain, company_id,
        coalesce(is_valid, false) AS accepted
    FROM {{new_rows_with_answers}}
), waiting AS (
    SELECT uuid,
        translate(trim(parent_domain, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM first_run AS tried
    WHERE NOT EXISTS (FROM first_run WHERE accepted AND uuid IS NOT DISTINCT FROM tried.uuid)
), runs AS (
    SELECT run_at, uuid, company_id, accepted FROM first_run
    UNION ALL
    SELECT TIMESTAMP '2019-07-02 07:00', uuid, company_id, coalesce(is_valid, false)
    FROM waiting LEFT JOIN {{lookup_answers}} AS answers
        ON domain = nullif(split_part(regexp_replace(address, '^(https?://)?(www[.])?', ''), '/', 1), '')
), stored AS (
    SELECT 'overrides' AS table_name, NULL::TIMESTAMP AS run_at, company_uuid AS entity_id FROM organization_overrides
    UNION ALL SELECT 'overrides', NULL, uuid FROM runs WHERE accepted
    UNION ALL SELECT 'history', run_at, company_id FROM runs WHERE accepted
    UNION ALL SELECT 'rejects', run_at, uuid FROM runs WHERE NOT accepted
)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL
