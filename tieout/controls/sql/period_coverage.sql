-- uses: inspected_export_lines, dated_package_lines, dated_scope_lines
WITH found AS (
    SELECT if(len(string_split(file_path, '/')) = 4, 'LC:', 'EUR:')
            || regexp_extract(string_split(file_path, '/')[-1][:-5], '^\S*') AS delivery,
        file_path[1:4]::INT AS fiscal_year, file_path[6:7]::INT AS month
    FROM inspected_export_lines
    WHERE reason IS DISTINCT FROM 'path'
    UNION SELECT 'packages', year(period)::INT, month(period)::INT FROM dated_package_lines
    UNION SELECT 'scopes', year(period)::INT, month(period)::INT FROM dated_scope_lines
), years AS (
    SELECT fiscal_year, max(month) AS cutoff_month FROM found GROUP BY ALL
), required AS (
    SELECT fiscal_year, true AS is_required,
        unnest(['packages', 'scopes', 'EUR:GRP', 'EUR:GRP-WEST', 'EUR:NORTH', 'EUR:SOUTH', 'EUR:ISLES']) AS delivery
    FROM years
), present AS (
    SELECT delivery, fiscal_year, list(month ORDER BY month) AS months FROM found GROUP BY ALL
)
SELECT delivery, fiscal_year, coalesce(is_required, false) AS is_required, coalesce(months, []) AS months_present,
    make_date(fiscal_year, months[-1], 1) AS latest_period, cutoff_month,
    [m FOR m IN generate_series(1, cutoff_month) IF NOT list_contains(coalesce(months, []), m)]::INT[] AS months_missing
FROM present FULL JOIN required USING (delivery, fiscal_year) JOIN years USING (fiscal_year)
