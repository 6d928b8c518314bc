WITH centred AS (
    SELECT company_id, warehouse_base_id, target_date, profit_amount,
        median(profit_amount::DOUBLE) OVER org AS median_profit
    FROM daily
    WHERE target_date BETWEEN '2024-06-23' AND '2024-09-20'
    WINDOW org AS (PARTITION BY company_id, warehouse_base_id)
    QUALIFY count(*) OVER org >= 14
)
SELECT *,
    median(abs(profit_amount - median_profit)) OVER (PARTITION BY company_id, warehouse_base_id)
        AS mad,
    0.6745 * (profit_amount - median_profit) / mad AS score
FROM centred
QUALIFY mad > 0 AND abs(score) > 3.5
