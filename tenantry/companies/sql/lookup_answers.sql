-- Every lookup answer with its JSON object, if it is one, and whether it is valid.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS value FROM company_payloads
), objects AS (
    SELECT domain, payload, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc FROM parsed
)
SELECT *, CASE WHEN json_type(doc, '$.id') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '$.id' END AS company_id,
    json_type(doc, '$.metrics.employees') IS NOT NULL AS is_valid,
    CASE WHEN json_type(doc, '$.metrics.employees') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.metrics.employees' AS BIGINT) END AS employees
FROM objects
