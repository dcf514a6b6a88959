-- uses: dated_scope_lines
SELECT table_name, code, period, count(*) AS n_rows, count(DISTINCT version) AS n_versions, n_versions > 1 AS rejected
FROM (
    SELECT 'scope_lines' AS table_name, unit_code AS code, period,
        [unit_name, conso_method, conso_pct::TEXT, own_pct::TEXT, fin_pct::TEXT, scope_code, currency] AS version
    FROM dated_scope_lines
    UNION ALL
    SELECT 'extra_units', unit_code, NULL, [unit_name, conso_method, conso_pct::TEXT, own_pct::TEXT, fin_pct::TEXT]
    FROM extra_units
    UNION ALL
    SELECT 'company_currencies', company_code, NULL, [currency] FROM company_currencies
    UNION ALL
    SELECT 'account_map', gl_account, map_period, [group_account] FROM account_map WHERE group_account IS NOT NULL
    UNION ALL
    SELECT 'fx_rates', currency, date_trunc('month', rate_period)::DATE, [rate_final::TEXT, rate_avg::TEXT]
    FROM fx_rates
    WHERE rate_period IS NOT NULL AND scenario IS DISTINCT FROM 'Budget'
)
WHERE code IS NOT NULL
GROUP BY table_name, code, period
HAVING n_rows > 1
