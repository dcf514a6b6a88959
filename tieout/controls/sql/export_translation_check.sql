-- uses: normalize_exports, complete_scopes, prepare_rates
WITH totals AS (
    SELECT scope, period, unit, account, sum(if(basis = 'LC', amount, 0))::DECIMAL(18, 4) AS ytd_lc,
        sum(if(basis = 'EUR', amount, 0))::DECIMAL(18, 4) AS ytd_eur
    FROM normalize_exports
    WHERE audit_id = '0LIA01'
    GROUP BY ALL
    HAVING bool_or(basis = 'LC')
)
SELECT totals.scope, period, unit, account, currency, ytd_lc, ytd_eur,
    if(account LIKE 'R%', average_rate, closing_rate) AS fx_rate,
    round((ytd_lc * 10000000000000::HUGEINT)::HUGEINT // nullif(fx_rate * 1000000::HUGEINT, 0)::HUGEINT
        * 0.0000001, 6)::DECIMAL(24, 6) AS expected_eur,
    (ytd_eur - expected_eur)::DECIMAL(24, 6) AS gap_eur, coalesce(abs(gap_eur) >= 10, true) AS breach
FROM totals LEFT JOIN complete_scopes USING (unit, period) LEFT JOIN prepare_rates USING (currency, period)
