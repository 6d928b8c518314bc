WITH exact AS (
    -- The margin in hundredths of a percent is n / d, rounded half to even below.
    SELECT *, (abs(profit_amount) * 1000)::HUGEINT * 10000 AS n, (sales_amount * 1000)::HUGEINT AS d
    FROM daily
    WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
)
SELECT company_id, warehouse_base_id, target_date, company_name, warehouse_name,
    sales_amount, cost_amount, profit_amount,
    if(d > 0, sign(profit_amount) * ((2 * n + d) // (2 * d) - ((2 * n) % (4 * d) = d)::INT), 0)
        ::BIGINT * 0.01 AS profit_margin
FROM exact
JOIN org_names USING (company_id, warehouse_base_id)
