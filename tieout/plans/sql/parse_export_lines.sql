-- uses: inspected_export_lines
SELECT file_path,
    CASE WHEN len(string_split(file_path, '/')) = 4 THEN 'LC' ELSE 'EUR' END AS basis,
    regexp_extract(string_split(file_path, '/')[-1][:-5], '^\S*') AS scope,
    make_date(file_path[1:4]::INT, file_path[6:7]::INT, 1) AS period,
    nullif(split_part(line_key, '/', 1), '') AS unit,
    nullif(split_part(line_key, '/', 2), '') AS account,
    nullif(split_part(line_key, '/', 3), '') AS flow,
    nullif(split_part(line_key, '/', 4), '') AS partner,
    nullif(split_part(line_key, '/', 5), '') AS audit_id,
    nullif(split_part(line_key, '/', 6), '') AS dim_le,
    nullif(split_part(line_key, '/', 7), '') AS dim_nu,
    (coalesce(try_cast(amount_text AS DECIMAL(28, 2)), 0) * 0.01)::DECIMAL(18, 4) AS amount
FROM inspected_export_lines
WHERE reason IS NULL
