SELECT user_selection AS region, month, count(*) AS goals, sum(goal) AS goal
FROM {{distinct_goals}}
WHERE select_grouping = 'Region' AND user_selection IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
