-- Beginning-of-month rows of the occupancy fact, dated the first of their month.
SELECT * REPLACE (date_trunc('month', month)::DATE AS month)
FROM bom_eom_occ_cap
WHERE bom_or_eom = 'bom' AND month IS NOT NULL
