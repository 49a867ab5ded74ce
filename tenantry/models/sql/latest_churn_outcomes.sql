-- The rows of account_churn_scores without their scores.
WITH active AS {{active_months}}, latest AS (
    FROM active WHERE month = (SELECT max(month) FROM active)
)
SELECT account_uuid, desks, account_uuid NOT IN (SELECT account_uuid FROM latest) AS churned
FROM active
WHERE month = (SELECT max(month) FROM active) - INTERVAL 1 MONTH
