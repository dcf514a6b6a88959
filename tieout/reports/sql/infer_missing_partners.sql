-- uses: conform_journals
WITH lines AS (
    SELECT *, coalesce(trading_partner, '') NOT IN ('', 'nan', 'S9999') AS is_named,
        count(*) OVER (PARTITION BY unit, erp_account) AS n_lines
    FROM conform_journals
), majorities AS (
    SELECT unit, erp_account, trading_partner AS suggested_partner, count(*) AS n_support
    FROM lines
    WHERE is_named
    GROUP BY ALL
    HAVING 2 * count(*) > min(n_lines)
)
SELECT line_id, unit, erp_account, period, amount_lc, suggested_partner, n_support, n_lines
FROM lines JOIN majorities USING (unit, erp_account)
WHERE NOT is_named
