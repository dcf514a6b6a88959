-- uses: monthly_group_figures, complete_scopes
SELECT unit, period, fin_pct, result_eur,
    round_even(result_eur::DECIMAL(22, 4) * fin_pct * 0.01, 2)::DECIMAL(18, 4) AS group_share_eur,
    (result_eur - group_share_eur)::DECIMAL(18, 4) AS minority_eur
FROM (
    SELECT unit, period, sum(amount_eur)::DECIMAL(18, 4) AS result_eur
    FROM monthly_group_figures
    WHERE account LIKE 'R%'
    GROUP BY ALL
) JOIN complete_scopes USING (unit, period)
WHERE conso_pct = 100
