-- uses: normalize_exports
WITH ytd AS (
    SELECT scope, period, struct_pack(unit, account, flow, partner, audit_id, dim_le, dim_nu) AS k,
        sum(amount) AS amount
    FROM normalize_exports
    WHERE basis = 'EUR' AND scope IN ('GRP', 'GRP-WEST', 'NORTH', 'SOUTH', 'ISLES')
    GROUP BY ALL
), carried AS (
    SELECT scope, (period + INTERVAL 1 MONTH)::DATE AS period, k, amount
    FROM ytd
    QUALIFY ytd.period < max(ytd.period) OVER (PARTITION BY year(ytd.period))
), movements AS (
    SELECT scope, period, k, coalesce(ytd.amount, 0) - coalesce(carried.amount, 0) AS amount
    FROM ytd FULL JOIN carried USING (scope, period, k)
), figures AS (
    SELECT * FROM movements WHERE scope <> 'GRP'
    UNION ALL
    SELECT 'CH', period, k, coalesce(whole.amount, 0) - coalesce(parts.amount, 0)
    FROM (SELECT * FROM movements WHERE scope = 'GRP') AS whole
    FULL JOIN (SELECT period, k, sum(amount) AS amount FROM movements WHERE scope <> 'GRP' GROUP BY ALL) AS parts
        USING (period, k)
)
SELECT scope, period, k.*, round_even(amount, 2)::DECIMAL(18, 4) AS amount_eur,
    'Consolidated' AS level, 'Actual' AS scenario
FROM figures
WHERE amount_eur <> 0
