-- Every version of the account map, without the G/L accounts that it maps in two ways.
SELECT map_period, gl_account, min(group_account) AS account
FROM account_map
WHERE gl_account IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT group_account) = 1
