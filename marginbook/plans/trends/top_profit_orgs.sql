SELECT row_number() OVER (
        ORDER BY total_profit DESC, company_name, warehouse_name, company_id, warehouse_base_id
    )::INT AS profit_rank,
    company_id, warehouse_base_id, company_name || ' - ' || warehouse_name AS org_label,
    total_profit
FROM trend_stats
QUALIFY profit_rank <= 3
