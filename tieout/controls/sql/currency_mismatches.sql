-- uses: conform_journals, complete_scopes
SELECT unit, period, local_currency, currency AS scope_currency, count(*) AS n_lines,
    sum(abs(amount_lc))::DECIMAL(28, 4) AS gross_lc
FROM conform_journals JOIN complete_scopes USING (unit, period)
WHERE currency IS NOT NULL AND (local_currency IS NULL OR local_currency <> currency)
GROUP BY ALL
