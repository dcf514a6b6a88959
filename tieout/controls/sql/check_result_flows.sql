-- uses: mapped_journals
SELECT file_path, count(*) AS n_lines, count(DISTINCT flow) AS n_flows, min(flow) <> max(flow) AS mixed,
    count(*) FILTER (regexp_full_match(flow_type, '120|F\d\d') AND flow_type <> 'F10') AS n_overruled
FROM mapped_journals
WHERE account LIKE 'R%'
GROUP BY ALL
