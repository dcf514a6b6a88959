-- uses: lite_ledger
SELECT *,
    (sum(profit_eur) OVER (PARTITION BY unit, profit_center, year(period) ORDER BY period))::DECIMAL(34, 6)
        AS ytd_profit_eur,
    (rank() OVER (PARTITION BY unit, period ORDER BY profit_eur DESC))::INT AS center_rank
FROM (
    SELECT unit, profit_center, period, sum(-amount_eur)::DECIMAL(34, 6) AS profit_eur
    FROM lite_ledger
    WHERE account LIKE 'R%'
    GROUP BY ALL
)
