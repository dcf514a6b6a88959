-- Every journal line with its three dates and three amounts read, null where they cannot be.
WITH parsed AS (
    SELECT *, contains(file_path, 'OPENING') AS is_opening,
        list_transform([posting_date, document_date, entry_date], lambda day: CASE
            WHEN contains(day, '0000') THEN NULL
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d{4}/\d\d?/\d\d?') THEN try_strptime(day, '%Y/%m/%d')
            WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%d/%m/%Y')
        END::DATE) AS days,
        list_transform([amount_local, amount_doc, amount_ledger], lambda amount: CASE
            WHEN regexp_full_match(replace(amount, ',', ''), ' *-?\d{1,12}(\.\d{1,4})? *')
            THEN try_cast(replace(amount, ',', '') AS DECIMAL(18, 4))
        END) AS amounts
    FROM journal_lines
)
SELECT *,
    CASE
        WHEN NOT is_opening THEN days[1]
        WHEN regexp_matches(file_path, '^\d{4}') THEN make_date(file_path[1:4]::INT, 1, 1)
    END AS posted_on
FROM parsed
