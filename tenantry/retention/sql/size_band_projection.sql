WITH RECURSIVE banded AS (
    SELECT account_uuid, month, month = max(month) OVER () AS is_latest,
        CASE WHEN desks = 1 THEN '1' WHEN desks < 10 THEN '2-9' WHEN desks < 50 THEN '10-49' ELSE '50+' END AS band
    FROM {{active_months}}
), bands AS (
    SELECT unnest(['1', '2-9', '10-49', '50+', 'gone']) AS band
), observed AS (
    SELECT now.band, coalesce(later.band, 'gone') AS next_band, count(*) AS moves
    FROM banded AS now
    LEFT JOIN banded AS later ON later.account_uuid = now.account_uuid AND later.month = now.month + INTERVAL 1 MONTH
    WHERE NOT now.is_latest
    GROUP BY ALL
), shares AS (
    SELECT band, coalesce(next_band, band) AS next_band,
        coalesce(moves / sum(moves) OVER (PARTITION BY band), 1) AS share
    FROM bands LEFT JOIN observed USING (band)
), chain AS (
    SELECT 0 AS months_ahead, band, count(*)::DOUBLE AS accounts FROM banded WHERE is_latest GROUP BY band
    UNION ALL
    SELECT months_ahead + 1, next_band, sum(accounts * share)
    FROM chain JOIN shares USING (band)
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_band
)
SELECT months_ahead, band AS size_band, coalesce(accounts, 0) AS expected_accounts
FROM (SELECT band, unnest(generate_series(0, 12))::INT AS months_ahead FROM bands) AS grid
LEFT JOIN chain USING (band, months_ahead)
