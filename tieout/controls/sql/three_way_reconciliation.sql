-- uses: revalued_ledger, monthly_group_figures
WITH booked AS (
    SELECT scope, unit, account, period,
        sum(amount_eur) FILTER (source = 'SAP' AND entry_type = 'Original') AS journals,
        sum(amount_eur) FILTER (source = 'Differences' AND entry_type = 'Original') AS package_gap,
        sum(amount_eur) FILTER (entry_type = 'Revaluation') AS revaluation,
        sum(amount_eur) FILTER (source = 'Differences Consol') AS consol_gap,
        sum(amount_eur) AS total
    FROM revalued_ledger
    GROUP BY ALL
), reported AS (
    SELECT scope, coalesce(unit, '-') AS unit, account, period, sum(amount_eur) AS total
    FROM monthly_group_figures
    GROUP BY ALL
)
SELECT scope, unit, account, period, coalesce(journals, 0)::DECIMAL(34, 6) AS journals_eur,
    coalesce(package_gap, 0)::DECIMAL(34, 6) AS package_gap_eur,
    coalesce(revaluation, 0)::DECIMAL(34, 6) AS revaluation_eur,
    coalesce(consol_gap, 0)::DECIMAL(34, 6) AS consol_gap_eur, coalesce(reported.total, 0)::DECIMAL(34, 6) AS group_eur,
    (group_eur - coalesce(booked.total, 0))::DECIMAL(34, 6) AS residual_eur
FROM booked FULL JOIN reported USING (scope, unit, account, period)
