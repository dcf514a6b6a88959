-- uses: monthly_packages, complete_scopes, prepare_rates
WITH results AS (
    SELECT unit, period, currency, sum(amount_lc)::DECIMAL(18, 4) AS result_lc,
        (sum(amount_lc) * 10000000000000)::HUGEINT AS dividend, (average_rate * 1000000::HUGEINT)::HUGEINT AS divisor
    FROM monthly_packages JOIN complete_scopes USING (unit, period) JOIN prepare_rates USING (currency, period)
    WHERE account LIKE 'R%' AND average_rate <> 0
    GROUP BY ALL
)
SELECT unit, now.period, currency, now.result_lc, earlier.result_lc AS prior_lc,
    round(now.dividend // now.divisor * 0.0000001, 6)::DECIMAL(24, 6) AS result_eur,
    round(earlier.dividend // earlier.divisor * 0.0000001, 6)::DECIMAL(24, 6) AS prior_eur,
    round(now.dividend // earlier.divisor * 0.0000001, 6)::DECIMAL(24, 6) AS constant_eur,
    (constant_eur - prior_eur)::DECIMAL(24, 6) AS business_effect,
    (result_eur - constant_eur)::DECIMAL(24, 6) AS currency_effect
FROM results AS now JOIN results AS earlier USING (unit, currency)
WHERE earlier.period + INTERVAL 1 YEAR = now.period
