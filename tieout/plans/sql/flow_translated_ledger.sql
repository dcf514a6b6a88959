-- uses: ledger_at_flow_rates, group_figures_local
WITH terms AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, currency, amount_lc AS lc, amount_eur AS eur
    FROM group_figures_local
    UNION ALL
    SELECT unit, account, flow, audit_id, partner, scope, period, currency, -amount_lc, -amount_eur
    FROM ledger_at_flow_rates
)
SELECT source, line_id, unit, account, flow, audit_id, partner, scope, period, currency, gl_account, document_number,
    amount_lc, amount_eur
FROM ledger_at_flow_rates
UNION ALL BY NAME
SELECT 'Differences Consol' AS source, * EXCLUDE (lc, eur),
    coalesce(sum(lc), 0)::DECIMAL(18, 4) AS amount_lc, coalesce(sum(eur), 0)::DECIMAL(24, 6) AS amount_eur
FROM terms
GROUP BY ALL
