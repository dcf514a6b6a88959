-- uses: inspected_journal_lines
SELECT line_id, file_path, received_at, is_opening, company_code AS unit,
    date_trunc('month', posted_on)::DATE AS period, posted_on AS posting_date,
    days[2] AS document_date, days[3] AS entry_date,
    amounts[1] AS amount_lc, amounts[2] AS amount_doc, amounts[3] AS amount_ledger,
    gl_account, trading_partner, local_currency, document_currency, fiscal_month, document_number, document_type,
    reversed_with, reference_no, user_name, header_text, line_text, assignment_no, order_no, wbs_element,
    purchasing_document, material, cost_center, erp_account, profit_center, asset_no, flow_type, vendor_no,
    customer_no, item_no
FROM inspected_journal_lines
WHERE posted_on IS NOT NULL AND amounts[1] IS NOT NULL
