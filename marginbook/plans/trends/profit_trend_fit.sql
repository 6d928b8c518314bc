WITH points AS (
    SELECT company_id, warehouse_base_id, target_date - DATE '2024-06-23' AS x,
        coalesce(profit_amount, 0) AS y
    FROM (
        SELECT DISTINCT company_id, warehouse_base_id
        FROM daily
        WHERE target_date BETWEEN '2024-06-23' AND '2024-09-20'
    )
    JOIN calendar ON calendar.target_date BETWEEN '2024-06-23' AND '2024-09-20'
    LEFT JOIN daily USING (company_id, warehouse_base_id, target_date)
)
SELECT company_id, warehouse_base_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared,
    CASE sign(90 * sum(x * y) - sum(x)::BIGINT * sum(y))
        WHEN 1 THEN 'rising' WHEN 0 THEN 'flat' ELSE 'falling' END AS direction
FROM points
GROUP BY ALL
