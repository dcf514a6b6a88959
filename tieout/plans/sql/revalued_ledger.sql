-- uses: translate_ledger, fx_revaluation, consolidation_differences
WITH entries AS (
    SELECT *, 'Original' AS entry_type, period AS origin_period FROM translate_ledger
    UNION ALL BY NAME
    SELECT *, 'Revaluation' AS entry_type FROM fx_revaluation
    UNION ALL BY NAME
    SELECT *, 'Original' AS entry_type, 'Differences Consol' AS source FROM consolidation_differences
)
SELECT source, entry_type, line_id, coalesce(unit, '-') AS unit, coalesce(account, '-') AS account,
    coalesce(flow, '-') AS flow, coalesce(audit_id, '-') AS audit_id, partner, scope, period, origin_period,
    coalesce(currency, '-') AS currency, coalesce(dim_le, '-') AS dim_le, coalesce(dim_nu, '-') AS dim_nu,
    if(coalesce(gl_account, '-') IN ('-', '0'), coalesce(account, '-'), gl_account) AS gl_account,
    if(coalesce(profit_center, '') IN ('', '-'), coalesce(unit, '-') || '0000', profit_center) AS profit_center,
    conso_pct,
    if(source = 'SAP', coalesce(document_number, '-'), document_number) AS document_number,
    if(source = 'SAP', coalesce(line_text, 'na'), line_text) AS line_text,
    fx_rate, amount_lc, amount_eur
FROM entries
WHERE abs(amount_eur) > 0.01
