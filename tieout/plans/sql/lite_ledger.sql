-- uses: revalued_ledger
SELECT unit, account, audit_id, flow, partner, period, scope, currency, dim_le, dim_nu, entry_type, source,
    gl_account, profit_center, conso_pct, fx_rate,
    coalesce(sum(amount_lc), 0)::DECIMAL(18, 4) AS amount_lc, sum(amount_eur)::DECIMAL(24, 6) AS amount_eur
FROM revalued_ledger
GROUP BY ALL
