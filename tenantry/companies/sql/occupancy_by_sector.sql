WITH profiles AS (
    SELECT company_id AS organization_uuid, doc ->> '$.category.sector' AS named_sector, employees
    FROM {{lookup_answers}}
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY doc ->> '$.indexedAt' DESC NULLS LAST, domain) = 1
), classes AS (
    SELECT month, coalesce(named_sector, '(Unknown)') AS sector,
        CASE WHEN employees >= 500 THEN 'enterprise' WHEN employees < 500 THEN 'smaller'
            ELSE 'unknown' END AS size_class,
        sum(desks)::BIGINT AS desks, count(DISTINCT organization_uuid) AS orgs_count
    FROM {{overridden_rentals}} AS rentals LEFT JOIN profiles USING (organization_uuid)
    GROUP BY ALL
)
SELECT *, desks / nullif(sum(desks) OVER (PARTITION BY month), 0) AS share FROM classes
