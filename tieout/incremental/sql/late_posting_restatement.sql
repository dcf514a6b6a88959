-- uses: mapped_journals, monthly_packages
WITH terms AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, amount_lc AS term, false AS is_late
    FROM monthly_packages
    UNION ALL
    SELECT unit, account, flow, audit_id, partner, scope, period, -amount_lc,
        epoch(received_at) >= epoch(period + INTERVAL 1 MONTH + INTERVAL 9 DAY)
    FROM mapped_journals JOIN (SELECT line_id, received_at FROM journal_lines) USING (line_id)
)
SELECT unit, account, flow, audit_id, partner, scope, period, count(*) FILTER (is_late) AS n_late,
    (sum(-term) FILTER (is_late))::DECIMAL(18, 4) AS late_lc,
    (sum(term) FILTER (NOT is_late))::DECIMAL(18, 4) AS before_lc, sum(term)::DECIMAL(18, 4) AS after_lc,
    if(bool_and(is_late), 'insert', 'update') AS change_type
FROM terms
GROUP BY ALL
HAVING n_late > 0
