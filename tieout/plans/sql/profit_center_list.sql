-- uses: lite_ledger
SELECT DISTINCT unit, profit_center FROM lite_ledger
