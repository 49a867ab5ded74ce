WITH active AS (
    SELECT *, month = min(month) OVER (PARTITION BY account_uuid) AS is_new FROM {{active_months}}
), carried AS (
    SELECT account_uuid, (month + INTERVAL 1 MONTH)::DATE AS month, desks AS former FROM active
), changes AS (
    FROM active FULL JOIN carried USING (account_uuid, month)
), calendar AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM active
)
SELECT month,
    coalesce(sum(former), 0)::BIGINT AS opening_desks,
    coalesce(sum(desks) FILTER (is_new), 0)::BIGINT AS new_desks,
    coalesce(sum(desks) FILTER (former IS NULL AND NOT is_new), 0)::BIGINT AS returned_desks,
    coalesce(sum(desks - former) FILTER (desks > former), 0)::BIGINT AS expansion_desks,
    coalesce(sum(former - desks) FILTER (desks < former), 0)::BIGINT AS contraction_desks,
    coalesce(sum(former) FILTER (desks IS NULL), 0)::BIGINT AS churned_desks,
    coalesce(sum(desks), 0)::BIGINT AS closing_desks
FROM calendar LEFT JOIN changes USING (month)
GROUP BY month
