WITH active AS (
    SELECT *, min(month) OVER (PARTITION BY account_uuid) AS cohort_month FROM {{active_months}}
), triangle AS (
    SELECT cohort_month,
        unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT cohort_month FROM active)
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS age,
        count(account_uuid) AS active_accounts, coalesce(sum(desks), 0)::BIGINT AS desks
    FROM triangle LEFT JOIN active USING (cohort_month, month)
    GROUP BY ALL
)
SELECT *,
    active_accounts / first_value(active_accounts) OVER cohort AS account_retention,
    desks / first_value(desks) OVER cohort AS desk_retention
FROM cells
WINDOW cohort AS (PARTITION BY cohort_month ORDER BY age)
