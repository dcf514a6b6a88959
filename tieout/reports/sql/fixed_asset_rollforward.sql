-- uses: lite_ledger
SELECT unit, account[1:3] AS asset_class, year(period)::INT AS fiscal_year,
    sum(if(flow = 'F00', amount_eur, 0))::DECIMAL(34, 6) AS opening_eur,
    sum(if(flow = 'F20', amount_eur, 0))::DECIMAL(34, 6) AS additions_eur,
    sum(if(flow IN ('F30', 'F32'), amount_eur, 0))::DECIMAL(34, 6) AS disposals_eur,
    sum(if(flow = 'F45', amount_eur, 0))::DECIMAL(34, 6) AS transfers_eur,
    sum(if(flow = 'F80', amount_eur, 0))::DECIMAL(34, 6) AS currency_eur,
    sum(if(flow IN ('F00', 'F20', 'F30', 'F32', 'F45', 'F80'), 0, amount_eur))::DECIMAL(34, 6) AS other_eur,
    sum(amount_eur)::DECIMAL(34, 6) AS closing_eur,
    sum(if(source = 'SAP', amount_eur, 0))::DECIMAL(34, 6) AS from_journals_eur
FROM lite_ledger
WHERE asset_class IN ('A42', 'A43', 'A44')
GROUP BY ALL
