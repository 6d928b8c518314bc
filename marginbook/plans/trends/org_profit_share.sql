SELECT company_id, warehouse_base_id, company_name, warehouse_name, total_profit, avg_profit,
    row_number() OVER best_first AS profit_rank,
    total_profit / nullif(sum(total_profit) OVER (), 0) AS profit_ratio,
    sum(total_profit) OVER best_first / nullif(sum(total_profit) OVER (), 0) AS cumulative_ratio
FROM trend_stats
WINDOW best_first AS (
    ORDER BY total_profit DESC, company_name, warehouse_name, company_id, warehouse_base_id
)
