-- uses: conform_journals, account_map_versions, current_account_map
SELECT unit, period, line.gl_account, earlier.account AS old_account, latest.account AS new_account,
    count(*) AS n_lines, sum(amount_lc)::DECIMAL(28, 4) AS amount_lc
FROM conform_journals AS line
ASOF LEFT JOIN (SELECT DISTINCT map_period FROM account_map) AS issue ON period >= issue.map_period
LEFT JOIN account_map_versions AS earlier
    ON earlier.map_period = issue.map_period AND earlier.gl_account = line.gl_account
LEFT JOIN current_account_map AS latest ON latest.fiscal_year = year(period) AND latest.gl_account = line.gl_account
WHERE old_account IS DISTINCT FROM new_account
GROUP BY ALL
