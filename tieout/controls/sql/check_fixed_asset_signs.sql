-- uses: lite_ledger
SELECT * EXCLUDE (amount_lc, amount_eur), lower(account[1:3] || '_' || flow) AS rule_name, amount_lc, amount_eur
FROM lite_ledger
WHERE account LIKE 'A42_____' AND flow = 'F20' AND amount_eur < 0
    OR account LIKE 'A43_____' AND flow = 'F30' AND amount_eur > 0
    OR account LIKE 'A44_____' AND flow = 'F32' AND amount_eur > 0
