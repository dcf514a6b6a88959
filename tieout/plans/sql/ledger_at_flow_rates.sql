-- uses: unit_ledger, complete_scopes, prepare_rates
-- Each unit ledger row in EUR twice: at the rate of its flow and at the closing rate.
SELECT ledger.*, currency,
    CASE flow WHEN 'F00' THEN opening_rate WHEN 'F80' THEN 0 ELSE average_rate END AS rate,
    round((amount_lc * 10000000000000::HUGEINT)::HUGEINT // nullif(rate * 1000000::HUGEINT, 0)::HUGEINT
        * 0.0000001, 6)::DECIMAL(24, 6) AS amount_eur,
    round((amount_lc * 10000000000000::HUGEINT)::HUGEINT // nullif(closing_rate * 1000000::HUGEINT, 0)::HUGEINT
        * 0.0000001, 6)::DECIMAL(24, 6) AS at_closing_rate
FROM unit_ledger AS ledger
LEFT JOIN complete_scopes USING (unit, period)
LEFT JOIN prepare_rates USING (currency, period)
