-- uses: conform_journals
SELECT unit, year(period)::INT AS fiscal_year, document_number, count(*) AS n_lines,
    count(DISTINCT file_path) AS n_files, sum(greatest(amount_lc, 0))::DECIMAL(28, 4) AS debits,
    sum(least(amount_lc, 0))::DECIMAL(28, 4) AS credits, sum(amount_lc)::DECIMAL(28, 4) AS imbalance
FROM conform_journals
WHERE unit IS NOT NULL AND document_number IS NOT NULL
GROUP BY ALL
HAVING abs(imbalance) > 0.01
