-- uses: lite_ledger, monthly_group_figures
SELECT * FROM lite_ledger WHERE period <= (SELECT max(period) FROM monthly_group_figures)
