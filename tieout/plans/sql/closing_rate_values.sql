-- uses: ledger_at_flow_rates
SELECT unit, account, flow, period, currency, sum(amount_lc)::DECIMAL(28, 4) AS amount_lc,
    sum(amount_eur)::DECIMAL(34, 6) AS flow_eur, sum(at_closing_rate)::DECIMAL(34, 6) AS closing_eur,
    (sum(at_closing_rate) - sum(amount_eur))::DECIMAL(34, 6) AS gap_eur
FROM ledger_at_flow_rates
GROUP BY ALL
