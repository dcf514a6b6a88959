-- uses: monthly_group_figures, complete_scopes, translate_ledger, fx_revaluation
WITH terms AS (
    SELECT unit, account, flow, audit_id, partner, figures.scope, period, period AS origin_period, currency,
        coalesce(dim_le, '-') AS dim_le, coalesce(dim_nu, '-') AS dim_nu, amount_eur AS term
    FROM monthly_group_figures AS figures LEFT JOIN complete_scopes USING (unit, period)
    WHERE period <= (SELECT max(l.period) FROM translate_ledger AS l WHERE year(l.period) = year(figures.period))
    UNION ALL
    SELECT unit, account, flow, audit_id, partner, scope, period, period, currency, '-', '-', -amount_eur
    FROM translate_ledger
    UNION ALL
    SELECT unit, account, flow, audit_id, partner, scope, period, origin_period, currency, '-', '-', -amount_eur
    FROM fx_revaluation
)
SELECT * EXCLUDE (term), sum(term)::DECIMAL(24, 6) AS amount_eur FROM terms GROUP BY ALL HAVING sum(term) <> 0
