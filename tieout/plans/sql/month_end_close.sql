-- uses: normalize_exports, monthly_group_figures, monthly_packages, mapped_journals
-- uses: unit_ledger, revalued_ledger, lite_ledger
SELECT stage, period, count(*) AS n_rows, sum(amount)::DECIMAL(34, 6) AS total
FROM (
    SELECT 'normalize_exports' AS stage, period, amount FROM normalize_exports
    UNION ALL SELECT 'monthly_group_figures', period, amount_eur FROM monthly_group_figures
    UNION ALL SELECT 'monthly_packages', period, amount_lc FROM monthly_packages
    UNION ALL SELECT 'mapped_journals', period, amount_lc FROM mapped_journals
    UNION ALL SELECT 'unit_ledger', period, amount_lc FROM unit_ledger
    UNION ALL SELECT 'revalued_ledger', period, amount_eur FROM revalued_ledger
    UNION ALL SELECT 'lite_ledger', period, amount_eur FROM lite_ledger
)
GROUP BY ALL
