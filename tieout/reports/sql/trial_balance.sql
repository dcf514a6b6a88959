-- uses: conform_journals
WITH spans AS (
    SELECT unit, gl_account, min(period) AS first_period, max(max(period)) OVER (PARTITION BY year(period)) AS cutoff
    FROM conform_journals
    GROUP BY unit, gl_account, year(period)
), months AS (
    SELECT unit, gl_account, period, count(amount_lc) AS n_lines,
        sum(greatest(amount_lc, 0))::DECIMAL(28, 4) AS debits, sum(least(amount_lc, 0))::DECIMAL(28, 4) AS credits
    FROM (
        SELECT unit, gl_account, period, amount_lc FROM conform_journals
        UNION ALL
        SELECT unit, gl_account, unnest(generate_series(first_period, cutoff, INTERVAL 1 MONTH))::DATE, NULL FROM spans
    )
    GROUP BY ALL
)
SELECT unit, gl_account, period, n_lines,
    coalesce(sum(debits + credits) OVER earlier, 0)::DECIMAL(28, 4) AS brought_forward, debits, credits,
    (brought_forward + debits + credits)::DECIMAL(28, 4) AS carried_forward
FROM months
WINDOW earlier AS (
    PARTITION BY unit, gl_account, year(period) ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
