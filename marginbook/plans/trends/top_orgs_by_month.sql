SELECT strftime(target_date, '%Y-%m') AS target_month,
    row_number() OVER (
        PARTITION BY target_month
        ORDER BY sum(profit_amount) DESC, company_name, warehouse_name, company_id,
            warehouse_base_id
    )::INT AS profit_rank,
    company_id, warehouse_base_id, company_name || ' - ' || warehouse_name AS org_label,
    sum(profit_amount) AS total_profit
FROM daily
JOIN org_names USING (company_id, warehouse_base_id)
GROUP BY target_month, company_id, warehouse_base_id, company_name, warehouse_name
QUALIFY profit_rank <= 3
