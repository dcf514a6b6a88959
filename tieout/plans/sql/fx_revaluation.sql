-- uses: month_end_values
WITH changes AS (
    SELECT source, unit, account, flow, audit_id, partner, scope, reporting_period AS period,
        month_end_values.period AS origin_period, currency,
        if(source = 'SAP', coalesce(gl_account, '-'), gl_account) AS gl_account,
        if(source = 'SAP', coalesce(document_number, '-'), document_number) AS document_number,
        if(source = 'SAP', coalesce(line_text, 'na'), line_text) AS line_text,
        coalesce(value_eur, 0)
            - lag(coalesce(value_eur, 0)) OVER (PARTITION BY row_id ORDER BY reporting_period) AS change
    FROM month_end_values
)
SELECT * EXCLUDE (change), sum(change)::DECIMAL(24, 6) AS amount_eur
FROM changes
GROUP BY ALL
HAVING sum(change) <> 0
