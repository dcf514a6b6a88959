-- uses: parse_export_lines
WITH signed AS (
    SELECT basis, scope, period, unit, account, if(account LIKE 'R%', 'F10', flow) AS flow, partner, audit_id,
        dim_le, dim_nu, 'Actual' AS scenario, if(account[1] IN ('P', 'R'), -amount, amount) AS amount
    FROM parse_export_lines AS line
    WHERE partner IS DISTINCT FROM 'S9999'
        AND CASE
            WHEN account LIKE 'R%' THEN line.flow = 'F99'
            WHEN account = 'P8800000' THEN coalesce(line.flow, '') NOT IN ('F10', 'F99')
            ELSE line.flow IS DISTINCT FROM 'F99'
        END
)
SELECT * FROM signed WHERE partner IS NOT NULL
UNION ALL
SELECT basis, scope, period, unit, account, flow, 'S9999', audit_id, dim_le, dim_nu, scenario,
    (coalesce(sum(amount) FILTER (partner IS NULL), 0)
        - coalesce(sum(amount) FILTER (partner IS NOT NULL), 0))::DECIMAL(18, 4)
FROM signed
GROUP BY ALL
