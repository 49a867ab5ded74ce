WITH reported AS (
    SELECT month, region, sum(capacity)::BIGINT AS desk_cap_bom, sum(desk_occ)::BIGINT AS desk_occ_bom, true AS found
    FROM {{monthly_openings}} AS fact JOIN dim_location USING (location_uuid)
    WHERE region <> 'India'
    GROUP BY month, region
), spans AS (
    SELECT DISTINCT region, min(month) OVER () AS earliest, max(month) OVER () AS latest,
        min(month) OVER (PARTITION BY region) AS opened, max(month) OVER (PARTITION BY region) AS closed
    FROM reported
), calendar AS (
    SELECT *, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month FROM spans
)
SELECT month, region, date_diff('month', month, DATE '2019-07-01')::INT AS series_month,
    CASE WHEN found THEN 'reported' WHEN month < opened THEN 'before_opening'
        WHEN month > closed THEN 'after_closing' ELSE 'gap' END AS status,
    desk_cap_bom, desk_occ_bom
FROM calendar LEFT JOIN reported USING (month, region)
