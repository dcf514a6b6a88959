-- uses: parse_export_lines
SELECT basis, scope, period, unit, account, audit_id,
    sum(if(flow = 'F00', amount, 0))::DECIMAL(28, 4) AS opening,
    sum(if(flow IN ('F00', 'F99'), 0, amount))::DECIMAL(28, 4) AS movements,
    sum(if(flow = 'F99', amount, 0))::DECIMAL(28, 4) AS closing,
    sum(if(flow = 'F99', amount, -amount))::DECIMAL(28, 4) AS gap
FROM parse_export_lines
WHERE partner IS NULL AND account[1] IN ('A', 'P')
GROUP BY ALL
HAVING abs(gap) > 0.01
