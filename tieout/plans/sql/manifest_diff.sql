WITH books AS (
    SELECT DISTINCT file_path[:-6] AS stem
    FROM workbook_files
    WHERE file_path LIKE 'journals/%.xlsx' OR file_path LIKE 'journals/%.XLSX'
), converted AS (
    SELECT file_path[:-5] AS stem FROM csv_files WHERE file_path LIKE 'journals/%.csv'
)
SELECT stem, 'csv' AS missing FROM books ANTI JOIN converted USING (stem)
UNION ALL
SELECT stem, 'workbook' FROM converted ANTI JOIN books USING (stem)
