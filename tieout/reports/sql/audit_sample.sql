-- uses: conform_journals
WITH running AS (
    SELECT line_id, unit, year(period)::INT AS fiscal_year, posting_date, amount_lc,
        (sum(abs(amount_lc)) OVER (unit_year ORDER BY posting_date, line_id))::DECIMAL(28, 4) AS cumulative_lc,
        (sum(abs(amount_lc)) OVER unit_year)::DECIMAL(28, 4) AS population_lc
    FROM conform_journals
    WHERE NOT is_opening AND unit IS NOT NULL AND amount_lc <> 0
    WINDOW unit_year AS (PARTITION BY unit, year(period))
)
SELECT * EXCLUDE (point), count(*)::INT AS n_hits
FROM (SELECT *, unnest(generate_series(1, 25)) AS point FROM running)
WHERE (2 * point - 1) * population_lc > 50 * (cumulative_lc - abs(amount_lc))
    AND (2 * point - 1) * population_lc <= 50 * cumulative_lc
GROUP BY ALL
