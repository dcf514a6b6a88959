-- uses: dated_scope_lines, complete_scopes, monthly_group_figures
WITH carried AS (
    SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM complete_scopes
), moved AS (
    SELECT unit, period, sum(amount_eur) AS amount FROM monthly_group_figures WHERE account LIKE 'A%' GROUP BY ALL
)
SELECT unit, period,
    CASE
        WHEN earlier.scope IS NULL THEN 'joined'
        WHEN later.scope IS NULL THEN 'left'
        ELSE concat_ws(', ',
            if(later.scope <> earlier.scope, 'scope', NULL),
            if(later.conso_method IS DISTINCT FROM earlier.conso_method, 'conso_method', NULL),
            if(later.conso_pct IS DISTINCT FROM earlier.conso_pct, 'conso_pct', NULL),
            if(later.fin_pct IS DISTINCT FROM earlier.fin_pct, 'fin_pct', NULL),
            if(later.currency IS DISTINCT FROM earlier.currency, 'currency', NULL))
    END AS change,
    earlier.scope AS from_scope, later.scope AS to_scope, coalesce(amount, 0)::DECIMAL(28, 4) AS assets_moved_eur
FROM complete_scopes AS later FULL JOIN carried AS earlier USING (unit, period) LEFT JOIN moved USING (unit, period)
WHERE change <> '' AND period IN (
    SELECT period FROM dated_scope_lines INTERSECT SELECT (period + INTERVAL 1 MONTH)::DATE FROM dated_scope_lines
)
