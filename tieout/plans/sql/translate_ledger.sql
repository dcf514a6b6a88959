-- uses: unit_ledger, complete_scopes, prepare_rates
-- Decimals divide as doubles here, so a quotient is taken in integers to seven places and then rounded to six.
SELECT ledger.*, scopes.currency, if(account LIKE 'R%', average_rate, closing_rate) AS fx_rate,
    round((amount_lc * 10000000000000::HUGEINT)::HUGEINT // nullif(fx_rate * 1000000::HUGEINT, 0)::HUGEINT
        * 0.0000001, 6)::DECIMAL(24, 6) AS amount_eur
FROM unit_ledger AS ledger
LEFT JOIN complete_scopes AS scopes USING (unit, period)
LEFT JOIN prepare_rates USING (currency, period)
