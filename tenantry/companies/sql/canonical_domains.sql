WITH RECURSIVE pointers AS (
    SELECT domain AS origin, doc ->> '$.domain' AS target FROM {{lookup_answers}}
    WHERE json_type(doc, '$.domain') = 'VARCHAR' AND target NOT IN ('', domain)
), walks AS (
    SELECT domain, domain AS here, []::VARCHAR[] AS passed FROM company_payloads
    UNION ALL
    SELECT domain, target, list_append(passed, here)
    FROM walks JOIN pointers ON origin = here
    WHERE NOT list_contains(passed, here)
), ends AS (
    SELECT *, list_contains(passed, here) AS circular FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY domain)
)
SELECT domain, if(circular, list_min(passed[list_position(passed, here):]), here) AS canonical_domain,
    if(circular, NULL, len(passed))::INT AS hops, circular
FROM ends
