-- The package lines of files that lie in the folder of the month they are named for.
SELECT *, make_date(file_path[1:4]::INT, file_path[6:7]::INT, 1) AS period
FROM package_lines
WHERE regexp_full_match(file_path, '\d{4}/(0[1-9]|1[0-2])/[^/]+')
    AND contains(file_path[9:], ' ' || file_path[6:7] || 'M')
