-- uses: normalize_exports
SELECT period, least(unit, partner) AS unit_a, greatest(unit, partner) AS unit_b,
    if(account LIKE 'R%', 'result', 'balance') AS kind,
    sum(if(unit < partner, amount, 0))::DECIMAL(28, 4) AS side_a,
    sum(if(unit > partner, amount, 0))::DECIMAL(28, 4) AS side_b,
    sum(amount)::DECIMAL(28, 4) AS gap_eur, count(DISTINCT unit) = 1 AS one_sided
FROM normalize_exports
WHERE basis = 'EUR' AND scope = 'GRP' AND audit_id = '0LIA01' AND partner NOT IN ('S9999', unit)
    AND account[1] IN ('A', 'P', 'R')
GROUP BY ALL
HAVING abs(gap_eur) >= 10
