WITH fillers AS (
    SELECT report_month, series_month, 'Japan' AS region,
        0 AS churn_target, 0 AS churn_perc_to_target, 0 AS desk_churn, 0 AS churn_perc, 0 AS retention_perc
    FROM (VALUES (DATE '2017-10-01', 21), (DATE '2017-11-01', 20), (DATE '2017-12-01', 19), (DATE '2018-01-01', 18))
        AS months(report_month, series_month)
)
SELECT DISTINCT *
FROM ({{regional_kpis}} UNION ALL BY NAME {{all_regions_rollup}} UNION ALL BY NAME FROM fillers)
