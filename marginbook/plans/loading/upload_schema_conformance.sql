SELECT upload_id, coalesce(e.line_no, 0) AS line_no,
    if(u.company_id >= 0, u.company_id, NULL) AS company_id,
    if(u.warehouse_base_id >= 0, u.warehouse_base_id, NULL) AS warehouse_base_id,
    day AS target_date,
    if(length(u.title_code) <= 16, u.title_code, NULL) AS title_code,
    if(length(size_text) <= 16, size_text, NULL) AS size,
    quantity, price, amount,
    concat_ws(',',
        if(e.line_no > 0 AND amount IS NULL, 'amount', NULL),
        if(u.company_id >= 0, NULL, 'company_id'),
        if(e.line_no > 0 AND price IS NULL, 'price', NULL),
        if(e.line_no > 0 AND quantity IS NULL, 'quantity', NULL),
        if(length(size_text) > 16, 'size', NULL),
        if(day IS NULL, 'target_date', NULL),
        if(length(u.title_code) <= 16, NULL, 'title_code'),
        if(u.warehouse_base_id >= 0, NULL, 'warehouse_base_id')
    ) AS violations
FROM uploads u
LEFT JOIN upload_entries e USING (upload_id)
