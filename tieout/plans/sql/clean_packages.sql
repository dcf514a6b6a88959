-- uses: dated_package_lines
WITH reported AS (
    SELECT period, d_ru AS unit, d_ac AS account, if(d_ac LIKE 'R%', 'F10', d_fl) AS flow, d_au AS audit_id,
        d_t1 AS partner, sum(coalesce(p_amount, 0) * if(d_ac LIKE 'A%', 1, -1)) AS amount_lc
    FROM dated_package_lines
    WHERE d_ru LIKE '3%' AND d_ac[1] IN ('A', 'P', 'R') AND d_fl LIKE 'F%' AND d_fl[1:2] NOT IN ('FA', 'FB')
        AND d_t1 IS DISTINCT FROM 'S9999'
        AND coalesce(d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu, d_clientes, d_produtos) IS NULL
        AND NOT (d_ac = 'P8800000' AND d_fl = 'F10')
        AND if(d_ac LIKE 'R%', d_fl = 'F99', d_fl <> 'F99')
    GROUP BY ALL
), by_partner AS (
    SELECT * FROM reported WHERE partner IS NOT NULL
    UNION ALL
    SELECT period, unit, account, flow, audit_id, 'S9999', sum(if(partner IS NULL, amount_lc, -amount_lc))
    FROM reported
    GROUP BY ALL
)
SELECT * REPLACE (amount_lc::DECIMAL(18, 4) AS amount_lc) FROM by_partner WHERE amount_lc <> 0
