-- uses: conform_journals
WITH documents AS (
    SELECT unit, year(period)::INT AS fiscal_year, document_number,
        min(trading_partner) FILTER (trading_partner NOT IN ('', 'nan', 'S9999', unit)) AS partner,
        min(posting_date) AS posting_date, min(document_currency) AS document_currency,
        round(sum(greatest(amount_doc, 0)))::BIGINT AS doc_value
    FROM conform_journals
    WHERE NOT is_opening AND unit IS NOT NULL AND document_number IS NOT NULL
    GROUP BY ALL
), queued AS (
    SELECT *, row_number() OVER (
        PARTITION BY unit, partner, fiscal_year, document_currency, doc_value ORDER BY posting_date, document_number
    ) AS place
    FROM documents
    WHERE partner IS NOT NULL
)
SELECT own.* EXCLUDE (place), other.document_number AS matched_document,
    (other.posting_date - own.posting_date)::INT AS days_apart
FROM queued AS own
LEFT JOIN queued AS other
    ON other.unit = own.partner AND other.partner = own.unit AND other.fiscal_year = own.fiscal_year
    AND other.document_currency = own.document_currency AND other.doc_value = own.doc_value AND other.place = own.place
