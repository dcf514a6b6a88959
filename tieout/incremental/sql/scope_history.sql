-- uses: complete_scopes
WITH runs AS (
    SELECT unit, period, conso_method, conso_pct, own_pct, fin_pct, scope, currency,
        year(period) * 12 + month(period) - row_number() OVER (
            PARTITION BY unit, conso_method, conso_pct, own_pct, fin_pct, scope, currency ORDER BY period
        ) AS run
    FROM complete_scopes
)
SELECT unit, min(period) AS valid_from, nullif(max(period), (SELECT max(period) FROM complete_scopes)) AS valid_to,
    (row_number() OVER (PARTITION BY unit ORDER BY min(period)))::INT AS version_no,
    conso_method, conso_pct, own_pct, fin_pct, scope, currency
FROM runs
GROUP BY unit, run, conso_method, conso_pct, own_pct, fin_pct, scope, currency
