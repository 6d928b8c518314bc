SELECT DISTINCT posting_id, if(amount < 0, 'negative', 'too_large') AS reason, side,
    company_name, warehouse_name, target_date, amount, received_at
FROM ledger_postings
LEFT JOIN company_names USING (company_id)
LEFT JOIN warehouse_names USING (warehouse_base_id)
WHERE amount NOT BETWEEN 0 AND 1000000
