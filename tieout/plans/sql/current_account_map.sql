-- uses: account_map_versions
SELECT year(map_period)::INT AS fiscal_year, gl_account, account
FROM account_map_versions
WHERE map_period IN (SELECT max(map_period) FROM account_map GROUP BY year(map_period))
