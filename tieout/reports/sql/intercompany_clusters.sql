-- uses: parse_export_lines
WITH RECURSIVE named AS (
    SELECT year(period)::INT AS fiscal_year, unit, partner
    FROM parse_export_lines
    WHERE basis = 'EUR' AND scope = 'GRP' AND amount <> 0 AND partner NOT IN ('S9999', unit)
), links AS (
    SELECT DISTINCT * FROM (FROM named UNION ALL SELECT fiscal_year, partner, unit FROM named)
), reachable AS (
    SELECT fiscal_year, unit AS origin, unit FROM links
    UNION
    SELECT fiscal_year, origin, partner FROM reachable JOIN links USING (fiscal_year, unit)
), clusters AS (
    SELECT fiscal_year, origin AS unit, min(reachable.unit) AS cluster_id, count(*) AS cluster_size
    FROM reachable
    GROUP BY fiscal_year, origin
)
SELECT clusters.*, count(*) AS n_partners FROM clusters JOIN links USING (fiscal_year, unit) GROUP BY ALL
