-- uses: conform_journals, current_account_map, complete_scopes
SELECT line_id, file_path, is_opening, line.unit, account,
    CASE
        WHEN is_opening THEN 'F00'
        WHEN account LIKE 'R%' THEN 'F10'
        WHEN flow_type = '120' THEN 'F20'
        WHEN coalesce(flow_type, '') = '' AND account[1:3] IN ('A42', 'A43', 'A44') THEN 'F20'
        WHEN regexp_full_match(flow_type, 'F\d\d') THEN flow_type
        ELSE 'F15'
    END AS flow,
    '0LIA01' AS audit_id,
    if(coalesce(trading_partner, '') IN ('', 'nan'), 'S9999', trading_partner) AS partner,
    coalesce(own.scope, 'OTHER') AS scope, line.period, posting_date, line.gl_account, amount_lc,
    own.currency, own.unit_name, own.conso_method, own.conso_pct, own.own_pct, own.fin_pct,
    coalesce(other.conso_method, 'External') AS partner_method,
    flow_type, profit_center, document_number, line_text
FROM conform_journals AS line
LEFT JOIN current_account_map AS entry ON entry.gl_account = line.gl_account AND fiscal_year = year(line.period)
LEFT JOIN complete_scopes AS own ON own.unit = line.unit AND own.period = line.period
LEFT JOIN complete_scopes AS other ON other.unit = trading_partner AND other.period = line.period
WHERE NOT (is_opening AND coalesce(account, '') LIKE 'R%')
