-- uses: unit_ledger, clean_packages
WITH cutoffs AS (
    SELECT max(period) AS cutoff FROM clean_packages GROUP BY year(period)
), carried AS (
    SELECT struct_pack(unit, account, flow, audit_id, partner) AS k, cutoff, amount_lc,
        unnest(generate_series(period, cutoff, INTERVAL 1 MONTH))::DATE AS open_in
    FROM unit_ledger JOIN cutoffs ON year(cutoff) = year(period)
    WHERE source = 'Differences'
), open_months AS (
    SELECT k, cutoff, open_in, sum(amount_lc)::DECIMAL(28, 4) AS gap,
        month(open_in) - row_number() OVER (PARTITION BY k, cutoff ORDER BY open_in) AS spell
    FROM carried
    GROUP BY k, cutoff, open_in
    HAVING abs(gap) > 0.01
)
SELECT k.*, min(open_in) AS first_period, max(open_in) AS last_period, count(*)::INT AS n_months,
    max(abs(gap)) AS peak_lc, last(gap ORDER BY open_in) AS last_gap_lc,
    if(last_period = cutoff, 'open', 'cleared') AS status
FROM open_months
GROUP BY k, cutoff, spell
