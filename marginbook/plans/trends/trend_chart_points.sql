WITH axes AS (
    SELECT company_id, warehouse_base_id, min(profit_amount) AS low, max(profit_amount) AS high,
        CASE WHEN low < high THEN low - (high - low) * 0.1
            WHEN low = 0 THEN -100 ELSE least(low * 0.9, low * 1.1) END AS axis_low,
        CASE WHEN low < high THEN high + (high - low) * 0.1
            WHEN low = 0 THEN 100 ELSE greatest(low * 0.9, low * 1.1) END AS axis_high
    FROM (SELECT * REPLACE (profit_amount::DECIMAL(23, 3) AS profit_amount) FROM trend_series)
    GROUP BY company_id, warehouse_base_id
)
SELECT company_id, warehouse_base_id, target_date, profit_amount, axis_low, axis_high,
    ((target_date - DATE '2024-08-22') * 59 // 29)::INT AS x_pos,
    (14 * ((axis_high * 10000)::HUGEINT - (profit_amount * 10000)::HUGEINT)
        // ((axis_high - axis_low) * 10000)::HUGEINT)::INT AS y_pos,
    CASE sign(profit_amount) WHEN 1 THEN '●' WHEN 0 THEN '○' ELSE '▼' END AS symbol
FROM trend_series
JOIN axes USING (company_id, warehouse_base_id)
