-- uses: translate_ledger
SELECT scope, period, (row_number() OVER by_size)::INT AS gap_rank, unit, account, flow, audit_id, partner,
    amount_lc, amount_eur, (sum(abs(amount_eur)) OVER (PARTITION BY scope, period))::DECIMAL(34, 6) AS scope_gross_eur
FROM translate_ledger
WHERE source = 'Differences' AND abs(amount_eur) > 0.01
WINDOW by_size AS (
    PARTITION BY scope, period
    ORDER BY abs(amount_eur) DESC, unit NULLS FIRST, account NULLS FIRST, flow NULLS FIRST, audit_id NULLS FIRST,
        partner NULLS FIRST
)
QUALIFY gap_rank <= 10
