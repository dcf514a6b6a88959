-- uses: clean_packages, complete_scopes, prepare_rates
WITH balances AS (
    SELECT unit, period, account[1] AS account_class,
        sum(if(flow = 'F00', amount_lc, 0))::DECIMAL(18, 4) AS opening_lc,
        sum(if(flow = 'F00', 0, amount_lc))::DECIMAL(18, 4) AS movements_lc
    FROM clean_packages
    WHERE account_class <> 'R'
    GROUP BY ALL
), valued AS (
    SELECT balances.*, currency, list_transform(
        [[opening_lc, closing_rate], [opening_lc, opening_rate],
            [movements_lc, closing_rate], [movements_lc, average_rate]],
        lambda pair: round((pair[1] * 10000000000000::HUGEINT)::HUGEINT
            // nullif(pair[2] * 1000000::HUGEINT, 0)::HUGEINT * 0.0000001, 6)
    ) AS eur
    FROM balances LEFT JOIN complete_scopes USING (unit, period) LEFT JOIN prepare_rates USING (currency, period)
)
SELECT * EXCLUDE (eur), (eur[1] - eur[2])::DECIMAL(24, 6) AS on_opening_eur,
    (eur[3] - eur[4])::DECIMAL(24, 6) AS on_movements_eur,
    (on_opening_eur + on_movements_eur)::DECIMAL(24, 6) AS reserve_eur
FROM valued
