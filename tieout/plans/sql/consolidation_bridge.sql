-- uses: normalize_exports
SELECT period, unit, account, flow, partner, audit_id, dim_le, dim_nu,
    (coalesce(sum(amount) FILTER (scope = 'GRP'), 0)
        - coalesce(sum(amount) FILTER (scope <> 'GRP'), 0))::DECIMAL(18, 4) AS bridge_eur
FROM normalize_exports
WHERE basis = 'EUR' AND scope IN ('GRP', 'GRP-WEST', 'NORTH', 'SOUTH', 'ISLES')
GROUP BY ALL
HAVING bridge_eur <> 0
