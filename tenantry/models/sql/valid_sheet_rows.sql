-- The rows that override_mistake_scores ranks.
SELECT row_no, company_id, employees
FROM override_sheet JOIN {{lookup_answers}} AS answers ON domain = parent_domain
WHERE is_valid
