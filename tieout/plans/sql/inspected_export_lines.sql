-- Every export line with the first test that it fails, if any.
SELECT *,
    CASE
        WHEN NOT regexp_full_match(file_path, '\d{4}/(0[1-9]|1[0-2])/(LC/)?[^/]+\.csv') THEN 'path'
        WHEN NOT coalesce(regexp_full_match(line_key, '[^/]*/[^/]+(/[^/]*){5}'), false) THEN 'key'
        WHEN NOT coalesce(regexp_full_match(amount_text, ' *(-|-?\d{1,14}(\.\d\d?)?) *'), false) THEN 'amount'
    END AS reason
FROM export_lines
