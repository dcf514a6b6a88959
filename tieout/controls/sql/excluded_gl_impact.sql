-- uses: mapped_journals
SELECT unit, period, account, gl_account, count(*) AS n_lines, sum(amount_lc)::DECIMAL(28, 4) AS excluded_lc
FROM mapped_journals
WHERE regexp_full_match(gl_account, '\d+')
    AND (try_cast(gl_account AS DOUBLE) > 8800000000 OR ltrim(gl_account, '0') = '2629900999')
GROUP BY ALL
