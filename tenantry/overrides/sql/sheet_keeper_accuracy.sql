WITH decided AS (
    SELECT review_id, row_no, lower(trim(verdict, ' ')) AS said FROM override_reviews WHERE said IN ('right', 'wrong')
), standing AS (
    SELECT row_no, arg_max(said, review_id) = 'wrong' AS found_wrong, count(DISTINCT said) > 1 AS disagreed
    FROM decided
    GROUP BY row_no
), judged AS (
    SELECT *, EXISTS (
        FROM organization_overrides AS o
        WHERE company_uuid IS NOT DISTINCT FROM uuid AND o.parent_domain IS NOT DISTINCT FROM s.parent_domain
    ) AS applied
    FROM override_sheet AS s LEFT JOIN standing USING (row_no)
)
SELECT decided_by, count(*) AS entered, count(found_wrong) AS checked, count(*) FILTER (disagreed) AS disputed,
    count(*) FILTER (found_wrong) AS wrong, count(*) FILTER (found_wrong AND applied) AS wrong_and_applied,
    wrong / nullif(checked, 0) AS wrong_share
FROM judged
GROUP BY decided_by
