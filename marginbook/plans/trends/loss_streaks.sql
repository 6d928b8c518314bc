WITH losses AS (
    SELECT *, target_date - 1 IS DISTINCT FROM
        lag(target_date) OVER (PARTITION BY company_id, warehouse_base_id ORDER BY target_date)
            AS begins
    FROM daily
    WHERE profit_amount < 0
),
numbered AS (
    SELECT *, count_if(begins)
        OVER (PARTITION BY company_id, warehouse_base_id ORDER BY target_date) AS streak
    FROM losses
)
SELECT company_id, warehouse_base_id, min(target_date) AS start_date, max(target_date) AS end_date,
    count(*)::INT AS day_count, sum(profit_amount) AS total_profit,
    min(profit_amount) AS worst_profit,
    first(target_date ORDER BY profit_amount, target_date) AS worst_date
FROM numbered
GROUP BY company_id, warehouse_base_id, streak
HAVING count(*) >= 2
