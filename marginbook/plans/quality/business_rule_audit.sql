SELECT side, 'negative_amount' AS rule_name, item_id AS record_id, company_id, warehouse_base_id,
    target_date, amount, quantity * price::DECIMAL(23, 3) AS expected_amount
FROM entries
WHERE amount < 0
UNION ALL
SELECT side, 'amount_mismatch', item_id, company_id, warehouse_base_id,
    target_date, amount, quantity * price::DECIMAL(23, 3) AS expected_amount
FROM entries
WHERE amount != expected_amount
UNION ALL
SELECT side, 'future_date', report_id, company_id, warehouse_base_id, target_date, NULL, NULL
FROM reports
WHERE target_date > '2024-09-20'
