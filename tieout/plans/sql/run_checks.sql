-- uses: lite_ledger
WITH checked AS (
    SELECT 'unit_balance' AS check_name, unit AS item, period, amount_eur FROM lite_ledger
    UNION ALL
    SELECT 'result_accounts', account, period, amount_eur FROM lite_ledger WHERE account LIKE 'R____'
    UNION ALL
    SELECT 'balance_accounts', account, period, amount_eur FROM lite_ledger
    WHERE account LIKE 'A____' OR account LIKE 'P____'
    UNION ALL
    SELECT 'f28_accounts', unit, period, amount_eur FROM lite_ledger WHERE flow = 'F28'
    UNION ALL
    SELECT 'f28_accounts', unit, period, amount_eur FROM lite_ledger
    WHERE account IN ('R6833600', 'R6871000', 'R6872000', 'R6873000', 'R6874000', 'R6875000', 'R6876000',
        'R6876100', 'R6876200', 'R6876300', 'R6876900', 'R6878000', 'R6879000')
    UNION ALL
    SELECT 'f45_total', 'F45', period, amount_eur FROM lite_ledger WHERE flow = 'F45'
    UNION ALL
    SELECT 'consol_differences', scope, period, amount_eur FROM lite_ledger
    WHERE source = 'Differences Consol' AND audit_id = '0LIA01'
    UNION ALL
    SELECT 'package_differences', scope, period, amount_eur FROM lite_ledger WHERE source = 'Differences'
), monthly AS (
    SELECT check_name, item, year(period)::INT AS fiscal_year, month(period) AS month, sum(amount_eur) AS total
    FROM checked
    GROUP BY ALL
)
SELECT check_name, item, fiscal_year,
    sum(if(month = 1, total, 0))::DECIMAL(34, 6) AS m01,
    sum(if(month = 2, total, 0))::DECIMAL(34, 6) AS m02,
    sum(if(month = 3, total, 0))::DECIMAL(34, 6) AS m03,
    sum(if(month = 4, total, 0))::DECIMAL(34, 6) AS m04,
    sum(if(month = 5, total, 0))::DECIMAL(34, 6) AS m05,
    sum(if(month = 6, total, 0))::DECIMAL(34, 6) AS m06,
    sum(if(month = 7, total, 0))::DECIMAL(34, 6) AS m07,
    sum(if(month = 8, total, 0))::DECIMAL(34, 6) AS m08,
    sum(if(month = 9, total, 0))::DECIMAL(34, 6) AS m09,
    sum(if(month = 10, total, 0))::DECIMAL(34, 6) AS m10,
    sum(if(month = 11, total, 0))::DECIMAL(34, 6) AS m11,
    sum(if(month = 12, total, 0))::DECIMAL(34, 6) AS m12,
    max(abs(total)) >= 10 AS breach
FROM monthly
GROUP BY ALL
