-- uses: month_end_values
SELECT reporting_period, unit, account, currency, source, count(*) AS n_rows, count(*) - count(value_eur) AS n_unrated,
    sum(amount_lc)::DECIMAL(28, 4) AS balance_lc, coalesce(sum(value_eur), 0)::DECIMAL(34, 6) AS balance_eur
FROM month_end_values
GROUP BY ALL
