-- uses: monthly_packages
WITH months AS (
    SELECT unit, account, closing, date_diff('month', closing, period) AS x, sum(amount_lc) AS y
    FROM (SELECT *, max(period) OVER () AS closing FROM monthly_packages)
    WHERE account LIKE 'R%'
    GROUP BY ALL
), history AS (
    SELECT unit, account, closing, x, coalesce(y, 0)::DOUBLE AS y
    FROM (SELECT unit, account, closing, unnest(range(min(x), 0)) AS x FROM months GROUP BY unit, account, closing)
    LEFT JOIN months USING (unit, account, closing, x)
), fits AS (
    SELECT unit, account, count(*)::INT AS n_months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS expected_lc
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT unit, account, closing AS period, n_months, slope, expected_lc,
    sqrt(sum((y - expected_lc - slope * x) ^ 2) / (count(*) - 2)) AS residual_sd,
    coalesce(actual, 0)::DECIMAL(18, 4) AS actual_lc
FROM fits
JOIN history USING (unit, account)
LEFT JOIN (SELECT unit, account, y AS actual FROM months WHERE x = 0) USING (unit, account)
GROUP BY ALL
