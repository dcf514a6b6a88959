-- uses: unit_ledger
SELECT source, line_id, nullif(unit, '') AS unit, nullif(account, '') AS account, flow,
    nullif(audit_id, '') AS audit_id, nullif(partner, '') AS partner, nullif(scope, '') AS scope, period, amount_lc,
    nullif(gl_account, '') AS gl_account, nullif(profit_center, '') AS profit_center, conso_pct,
    nullif(document_number, '') AS document_number, nullif(line_text, '') AS line_text
FROM unit_ledger
