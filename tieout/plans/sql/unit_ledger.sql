-- uses: mapped_journals, monthly_packages
WITH reported AS (
    SELECT struct_pack(unit, account, flow, audit_id, partner, scope, period) AS k, amount_lc FROM monthly_packages
), posted AS (
    SELECT struct_pack(unit, account, flow, audit_id, partner, scope, period) AS k, sum(amount_lc) AS amount_lc
    FROM mapped_journals
    GROUP BY ALL
), gaps AS (
    SELECT k, (coalesce(reported.amount_lc, 0) - coalesce(posted.amount_lc, 0))::DECIMAL(18, 4) AS amount_lc
    FROM reported FULL JOIN posted USING (k)
)
SELECT 'SAP' AS source, line_id, unit, account, flow, audit_id, partner, scope, period, amount_lc,
    gl_account, profit_center, conso_pct, document_number, line_text
FROM mapped_journals
WHERE CASE
    WHEN regexp_full_match(gl_account, '\d+') THEN gl_account::DOUBLE <= 8800000000 AND gl_account::DOUBLE <> 2629900999
    ELSE true
END
UNION ALL BY NAME
SELECT 'Differences' AS source, k.*, amount_lc, '0' AS gl_account FROM gaps
