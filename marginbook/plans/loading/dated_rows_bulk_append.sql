SELECT id, target_date, user_id, quantity, amount, created,
    if(created < '2023-07-01', TIMESTAMP '2023-07-01', TIMESTAMP '2024-03-01') AS loaded_at
FROM user_daily_reports
