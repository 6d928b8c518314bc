SELECT CASE WHEN target_date < '2023-02-01' THEN 'p202301'
        WHEN target_date >= '2024-01-01' THEN 'pmax'
        ELSE strftime(target_date, 'p%Y%m') END AS range_name,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    min(target_date) AS first_date, max(target_date) AS last_date,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::BIGINT AS total_amount
FROM user_daily_reports
GROUP BY ALL
