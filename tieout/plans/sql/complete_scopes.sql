-- uses: dated_scope_lines
WITH listed AS (
    SELECT * FROM (SELECT DISTINCT * FROM dated_scope_lines WHERE unit_code IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY unit_code, period) = 1
), extras AS (
    SELECT * FROM (SELECT DISTINCT * FROM extra_units WHERE unit_code IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY unit_code) = 1
), currencies AS (
    SELECT * FROM (SELECT DISTINCT * FROM company_currencies)
    QUALIFY count(*) OVER (PARTITION BY company_code) = 1
), calendar AS (
    SELECT flatten(list(months)) AS months
    FROM (
        SELECT generate_series(date_trunc('year', max(period)), max(period), INTERVAL 1 MONTH) AS months
        FROM dated_scope_lines
        GROUP BY year(period)
    )
), fallback AS (
    SELECT extras.*, 'OTHER' AS scope_code, currency, unnest((SELECT months FROM calendar))::DATE AS period
    FROM extras LEFT JOIN currencies ON company_code = unit_code
), units AS (
    SELECT *, false AS is_fallback FROM listed
    UNION ALL BY NAME
    SELECT *, true AS is_fallback FROM fallback ANTI JOIN listed USING (unit_code, period)
)
SELECT unit_code AS unit, period, unit_name, conso_method, conso_pct, own_pct, fin_pct, scope_code,
    coalesce(short_name, 'OTHER') AS scope, currency, is_fallback
FROM units LEFT JOIN scope_aliases USING (scope_code)
