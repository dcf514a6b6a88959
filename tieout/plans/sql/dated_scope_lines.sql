-- The lines of scope files whose path names a month, with that month in place of the path.
SELECT * EXCLUDE (file_path),
    make_date(file_path[1:4]::INT, regexp_extract(file_path, '(\d+)M', 1)::INT, 1) AS period
FROM scope_lines
WHERE regexp_matches(file_path, '^\d{4}/') AND file_path LIKE '%Scope %' AND file_path LIKE '%.csv'
    AND try_cast(regexp_extract(file_path, '(\d+)M', 1) AS INT) BETWEEN 1 AND 12
