-- uses: clean_packages, complete_scopes
WITH ytd AS (
    SELECT period, struct_pack(unit, account, flow, audit_id, partner) AS k, amount_lc FROM clean_packages
), carried AS (
    SELECT (period + INTERVAL 1 MONTH)::DATE AS period, k, amount_lc
    FROM ytd
    QUALIFY ytd.period < max(ytd.period) OVER (PARTITION BY year(ytd.period))
), movements AS (
    SELECT k, period,
        round_even(coalesce(ytd.amount_lc, 0) - coalesce(carried.amount_lc, 0), 2)::DECIMAL(18, 4) AS amount_lc
    FROM ytd FULL JOIN carried USING (period, k)
)
SELECT k.*, movements.period, coalesce(scopes.scope, 'OTHER') AS scope, amount_lc
FROM movements LEFT JOIN complete_scopes AS scopes ON scopes.unit = k.unit AND scopes.period = movements.period
WHERE amount_lc <> 0
