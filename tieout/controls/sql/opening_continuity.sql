-- uses: mapped_journals
WITH lines AS (
    SELECT year(period)::INT AS fiscal_year, unit, if(account LIKE 'R%', 'P8800000', account) AS account,
        is_opening, amount_lc
    FROM mapped_journals
    WHERE unit IS NOT NULL AND account[1] IN ('A', 'P', 'R')
), opened AS (
    SELECT fiscal_year, unit, account, sum(amount_lc) AS amount FROM lines WHERE is_opening GROUP BY ALL
), closed AS (
    SELECT fiscal_year + 1 AS fiscal_year, unit, account, sum(amount_lc) AS amount FROM lines GROUP BY ALL
)
SELECT fiscal_year, unit, account, coalesce(opened.amount, 0)::DECIMAL(28, 4) AS opening_lc,
    coalesce(closed.amount, 0)::DECIMAL(28, 4) AS prior_closing_lc,
    (opening_lc - prior_closing_lc)::DECIMAL(28, 4) AS gap_lc
FROM opened FULL JOIN closed USING (fiscal_year, unit, account)
WHERE fiscal_year IN (SELECT fiscal_year FROM opened INTERSECT SELECT fiscal_year FROM closed) AND abs(gap_lc) > 0.01
