-- uses: monthly_group_figures, complete_scopes, prepare_rates
SELECT figures.* EXCLUDE (level, scenario), currency,
    CASE flow WHEN 'F00' THEN opening_rate WHEN 'F80' THEN 0 ELSE average_rate END::DECIMAL(12, 6) AS fx_rate,
    round(amount_eur::DECIMAL(24, 4) * fx_rate, 4)::DECIMAL(18, 4) AS amount_lc,
    round(amount_eur::DECIMAL(24, 4) * closing_rate, 4)::DECIMAL(18, 4) AS closing_lc
FROM monthly_group_figures AS figures
LEFT JOIN complete_scopes USING (unit, period)
LEFT JOIN prepare_rates USING (currency, period)
