SELECT count(DISTINCT org) AS org_count, sum(profit_amount) AS total_profit,
    avg(profit_amount) AS avg_profit,
    max(profit_amount) AS max_profit,
    first(target_date ORDER BY profit_amount DESC, org, target_date) AS max_date,
    min(profit_amount) AS min_profit,
    first(target_date ORDER BY profit_amount, org, target_date) AS min_date
FROM (
    SELECT *, (company_name, warehouse_name, company_id, warehouse_base_id) AS org
    FROM trend_series
    JOIN org_names USING (company_id, warehouse_base_id)
)
HAVING count(*) > 0
