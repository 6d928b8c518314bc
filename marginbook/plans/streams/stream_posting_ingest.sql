SELECT DISTINCT posting_id,
    CASE WHEN coalesce(p.side, '') NOT IN ('sales', 'cost') THEN 'bad_side'
        WHEN company_id IS NULL OR warehouse_base_id IS NULL OR target_date IS NULL
            OR p.title_code IS NULL OR amount IS NULL THEN 'missing_value'
        WHEN company_name IS NULL THEN 'unknown_company'
        WHEN warehouse_name IS NULL THEN 'unknown_warehouse'
        WHEN t.title_id IS NULL THEN 'unknown_title'
        WHEN target_date > received_at::DATE THEN 'future_date'
        WHEN amount < 0 THEN 'negative_amount'
        ELSE 'accepted' END AS verdict,
    p.side, company_id, warehouse_base_id, target_date,
    if(verdict = 'accepted', t.title_id, NULL) AS title_id, amount
FROM ledger_postings p
LEFT JOIN company_names USING (company_id)
LEFT JOIN warehouse_names USING (warehouse_base_id)
LEFT JOIN titles t ON t.side = p.side AND t.title_key = lower(strip_accents(p.title_code))
