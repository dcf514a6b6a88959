-- uses: conform_journals
WITH RECURSIVE lines AS (
    SELECT *, year(period)::INT AS fiscal_year FROM conform_journals
), named AS (
    SELECT DISTINCT unit, fiscal_year, document_number, reversed_with
    FROM lines SEMI JOIN (SELECT unit, fiscal_year, document_number AS reversed_with FROM lines)
        USING (unit, fiscal_year, reversed_with)
    WHERE reversed_with <> document_number
), links AS (
    SELECT * FROM (FROM named UNION ALL SELECT unit, fiscal_year, reversed_with, document_number FROM named)
), reachable AS (
    SELECT unit, fiscal_year, document_number AS origin, document_number FROM links
    UNION
    SELECT unit, fiscal_year, origin, reversed_with FROM reachable JOIN links USING (unit, fiscal_year, document_number)
), chained AS (
    SELECT *
    FROM lines JOIN (SELECT unit, fiscal_year, document_number, min(origin) AS chain_id FROM reachable GROUP BY ALL)
        USING (unit, fiscal_year, document_number)
), residuals AS (
    SELECT unit, fiscal_year, chain_id, sum(abs(net))::DECIMAL(28, 4) AS residual_lc
    FROM (SELECT unit, fiscal_year, chain_id, gl_account, sum(amount_lc) AS net FROM chained GROUP BY ALL)
    GROUP BY ALL
)
SELECT unit, fiscal_year, chain_id, count(DISTINCT document_number) AS n_documents,
    min(posting_date) AS first_posting, max(posting_date) AS last_posting, residual_lc
FROM chained JOIN residuals USING (unit, fiscal_year, chain_id)
GROUP BY ALL
