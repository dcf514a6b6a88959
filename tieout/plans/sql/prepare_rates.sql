WITH quotes AS (
    SELECT DISTINCT currency, date_trunc('month', rate_period)::DATE AS period,
        rate_final AS closing_rate, rate_avg AS average_rate
    FROM fx_rates
    WHERE currency IS NOT NULL AND rate_period IS NOT NULL AND scenario IS DISTINCT FROM 'Budget'
), agreed AS (
    SELECT * FROM quotes QUALIFY count(*) OVER (PARTITION BY currency, period) = 1
)
SELECT agreed.*, december.closing_rate AS opening_rate
FROM agreed
LEFT JOIN agreed AS december
    ON december.currency = agreed.currency AND december.period = make_date(year(agreed.period) - 1, 12, 1)
WHERE year(agreed.period) >= 2024
