-- uses: inspected_journal_lines, inspected_export_lines
SELECT 'journals' AS input_name, file_path, line_id, 'date' AS reason,
    if(is_opening, file_path, posting_date) AS raw_value
FROM inspected_journal_lines
WHERE posted_on IS NULL
UNION ALL
SELECT 'journals', file_path, line_id, 'amount', amount_local
FROM inspected_journal_lines
WHERE posted_on IS NOT NULL AND amounts[1] IS NULL
UNION ALL
SELECT 'exports', file_path, NULL, reason,
    CASE reason WHEN 'path' THEN file_path WHEN 'key' THEN line_key WHEN 'amount' THEN amount_text END
FROM inspected_export_lines
WHERE reason IS NOT NULL AND coalesce(line_key, amount_text) IS NOT NULL
