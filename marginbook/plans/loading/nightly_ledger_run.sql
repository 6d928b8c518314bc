WITH reloads AS (
    SELECT side, company_id, warehouse_base_id, target_date, title_id, total_amount AS uploaded
    FROM screened_uploads
    WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, company_id, warehouse_base_id, target_date, title_id
        ORDER BY received_at DESC, upload_id DESC
    ) = 1
), booked AS (
    SELECT r.*,
        (SELECT sum(amount) FROM items i WHERE i.side = r.side AND i.report_id = r.report_id)
            AS opening,
        (SELECT sum(amount) FROM merged_items WHERE sales_daily_report_id = r.report_id) AS merged
    FROM reports r
), staged AS (
    SELECT *, if(side = 'sales', 1, -1) AS direction, if(side = 'sales', merged, opening) AS corrected
    FROM booked
    FULL JOIN reloads USING (side, company_id, warehouse_base_id, target_date, title_id)
)
SELECT company_id, warehouse_base_id, target_date,
    sum(direction * coalesce(opening, 0)) AS opening_profit,
    sum(direction * coalesce(corrected, 0)) AS corrected_profit,
    sum(direction * coalesce(uploaded, corrected, 0)) AS closing_profit
FROM staged
GROUP BY ALL
