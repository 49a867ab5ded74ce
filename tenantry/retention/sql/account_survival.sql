WITH active AS {{active_months}}, first_stays AS (
    SELECT now.account_uuid, min(now.month) AS began, arg_min(now.desks, now.month) AS desks,
        min(now.month) FILTER (later.month IS NULL) AS lasted_through
    FROM active AS now
    LEFT JOIN active AS later ON later.account_uuid = now.account_uuid AND later.month = now.month + INTERVAL 1 MONTH
    GROUP BY now.account_uuid
), tenures AS (
    SELECT CASE WHEN desks = 1 THEN '1' WHEN desks < 10 THEN '2-9' ELSE '10+' END AS size_band,
        date_diff('month', began, lasted_through) + 1 AS length,
        lasted_through < (SELECT max(month) FROM active) AS has_ended,
        unnest(generate_series(1, length))::INT AS tenure
    FROM first_stays
    WHERE began > (SELECT min(month) FROM active)
), steps AS (
    SELECT size_band, tenure,
        count(*) FILTER (length > tenure OR has_ended) AS at_risk,
        count(*) FILTER (length = tenure AND has_ended) AS ended
    FROM tenures GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY size_band ORDER BY tenure) AS survival
FROM steps WHERE at_risk > 0
