-- uses: translate_ledger
SELECT unit, period, if(currency IS NULL, 'no_currency', if(fx_rate = 0, 'zero_rate', 'no_rate')) AS reason, currency,
    count(*) AS n_rows, sum(amount_lc)::DECIMAL(28, 4) AS net_lc, sum(abs(amount_lc))::DECIMAL(28, 4) AS gross_lc
FROM translate_ledger
WHERE amount_eur IS NULL AND amount_lc <> 0
GROUP BY ALL
