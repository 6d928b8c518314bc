SELECT *
FROM worker_days
WHERE target_date IN (
    SELECT target_date FROM user_daily_reports WHERE created::DATE - target_date > 14
)
