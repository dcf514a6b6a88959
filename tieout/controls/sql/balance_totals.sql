-- uses: monthly_group_figures, monthly_packages, mapped_journals
SELECT view_name, scope, period, count(*) AS n_rows, sum(greatest(amount, 0))::DECIMAL(28, 4) AS debits,
    sum(least(amount, 0))::DECIMAL(28, 4) AS credits, sum(amount)::DECIMAL(28, 4) AS balance
FROM (
    SELECT 'exports' AS view_name, scope, period, amount_eur AS amount FROM monthly_group_figures
    UNION ALL SELECT 'packages', scope, period, amount_lc FROM monthly_packages
    UNION ALL SELECT 'journals', scope, period, amount_lc FROM mapped_journals
)
GROUP BY ALL
