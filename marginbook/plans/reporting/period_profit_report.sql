WITH days AS (
    SELECT target_date, '全社' AS company_name, '全倉庫' AS warehouse_name,
        coalesce(sum(sales), 0) AS sales_amount, coalesce(sum(cost), 0) AS cost_amount,
        sales_amount - cost_amount AS profit_amount
    FROM calendar
    LEFT JOIN entries USING (target_date)
    WHERE target_date BETWEEN '2024-07-01' AND '2024-09-30'
    GROUP BY target_date
)
SELECT *, if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin,
    sum(sales_amount) OVER () AS total_sales,
    sum(cost_amount) OVER () AS total_cost,
    sum(profit_amount) OVER () AS total_profit,
    if(total_sales > 0, 100 * total_profit / total_sales, 0) AS total_margin
FROM days
