-- uses: mapped_journals
SELECT year(period)::INT AS fiscal_year, gl_account, currency, count(*) AS n_lines, count(DISTINCT unit) AS n_units,
    sum(amount_lc)::DECIMAL(28, 4) AS net_lc, sum(abs(amount_lc))::DECIMAL(28, 4) AS gross_lc,
    min(posting_date) AS first_posting, max(posting_date) AS last_posting
FROM mapped_journals
WHERE account IS NULL
GROUP BY ALL
