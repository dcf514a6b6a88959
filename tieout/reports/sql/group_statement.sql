-- uses: monthly_group_figures
WITH figures AS (
    SELECT scope, account[1] AS account_class, account, period AS own_period, amount_eur,
        max(period) OVER (PARTITION BY year(period)) AS cutoff
    FROM monthly_group_figures
), carried AS (
    SELECT *, unnest(generate_series(own_period, cutoff, INTERVAL 1 MONTH))::DATE AS period FROM figures
)
SELECT scope, account_class, account, period, sum(if(own_period = period, amount_eur, 0))::DECIMAL(28, 4) AS month_eur,
    sum(amount_eur)::DECIMAL(28, 4) AS ytd_eur
FROM carried
GROUP BY account_class, period, CUBE (scope, account)
