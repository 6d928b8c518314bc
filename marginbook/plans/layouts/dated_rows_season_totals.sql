SELECT * FROM worker_days WHERE target_date BETWEEN '2023-11-16' AND '2024-01-15'
