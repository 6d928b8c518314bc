SELECT side, record_kind, record_id, company_id, target_date,
    (target_date + INTERVAL 1 YEAR)::DATE AS last_open_date, updated_at,
    (updated_at::DATE - last_open_date)::INT AS days_late
FROM (
    SELECT side, 'report' AS record_kind, report_id AS record_id, company_id, target_date,
        updated_at
    FROM reports
    UNION ALL
    SELECT side, 'item', item_id, company_id, target_date, updated_at FROM entries
)
WHERE days_late > 0
