-- uses: translate_ledger, monthly_group_figures, complete_scopes
WITH filled AS (
    SELECT 'unit_ledger' AS input_name, count(*) AS n_rows,
        count(COLUMNS('^(unit|account|flow|audit_id|partner|scope|period|currency|amount_eur)$'))
    FROM translate_ledger
    UNION ALL BY NAME
    SELECT 'group_figures' AS input_name, count(*) AS n_rows,
        count(COLUMNS('^(unit|account|flow|audit_id|partner|scope|period|currency|amount_eur)$'))
    FROM (SELECT f.*, currency FROM monthly_group_figures AS f LEFT JOIN complete_scopes USING (unit, period))
)
SELECT input_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (input_name, n_rows)) INTO NAME column_name VALUE n_filled)
