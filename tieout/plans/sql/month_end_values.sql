-- uses: translate_ledger, prepare_rates
-- Each ledger row at every month end from its own to its year's last, with its value at that month's rate.
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_id, max(period) OVER (PARTITION BY year(period)) AS cutoff
    FROM translate_ledger
), repeated AS (
    SELECT *, unnest(generate_series(period, cutoff, INTERVAL 1 MONTH))::DATE AS reporting_period FROM numbered
)
SELECT repeated.*, if(account LIKE 'R%', average_rate, closing_rate) AS rate,
    round((amount_lc * 10000000000000::HUGEINT)::HUGEINT // nullif(rate * 1000000::HUGEINT, 0)::HUGEINT
        * 0.0000001, 6)::DECIMAL(24, 6) AS value_eur
FROM repeated
LEFT JOIN prepare_rates AS rates ON rates.currency = repeated.currency AND rates.period = reporting_period
