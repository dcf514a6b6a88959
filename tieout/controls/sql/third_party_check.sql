-- uses: parse_export_lines
SELECT *, (reported - recomputed)::DECIMAL(28, 4) AS gap
FROM (
    SELECT basis, scope, period, unit, account, flow, audit_id, dim_le, dim_nu,
        (sum(amount) FILTER (partner = 'S9999'))::DECIMAL(28, 4) AS reported,
        (sum(if(partner IS NULL, amount, 0)) - sum(if(partner <> 'S9999', amount, 0)))::DECIMAL(28, 4) AS recomputed,
        count(partner) < count(*) AS has_total
    FROM parse_export_lines
    GROUP BY ALL
)
WHERE abs(gap) > 0.01
