worker_days AS (
    SELECT target_date,
        CASE WHEN target_date < '2023-02-01' THEN 'p202301'
            WHEN target_date < '2024-01-01' THEN strftime(target_date, 'p%Y%m')
            ELSE 'pmax' END AS range_name,
        count(*) AS row_count, sum(quantity) AS total_quantity, sum(amount) AS total_amount
    FROM user_daily_reports
    GROUP BY ALL
)
