SELECT company_id, warehouse_base_id, target_date,
    count(i.id) AS item_count, coalesce(sum(amount), 0) AS sales_amount
FROM sales_daily_reports r
LEFT JOIN merged_items i ON i.sales_daily_report_id = r.id
GROUP BY ALL
