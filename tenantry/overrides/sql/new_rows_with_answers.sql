-- The sheet rows still waiting, each beside the lookup's answer for its domain, if there is one.
SELECT * FROM {{new_override_rows}} AS waiting LEFT JOIN {{lookup_answers}} AS answers ON domain = parent_domain
